"""Quality of documents, judged line by line with a linear-chain conditional random field.

Each line that holds a word is a link of a chain with two states, content and
boilerplate.  A line's features (shares of symbols, capitals, digits and repeated
words, length, ...) speak for one of the states, and so do the states of its
neighbours.  Viterbi decoding finds the likeliest labels of all lines together.  A
document is kept if most of its words stand on content lines and it passes two plain
rules: at least ``MIN_WORDS`` words, and at most half of its words in repeated
three-word runs.

The field is fitted on at most ``fit_rows`` documents with a quality label, of each its
first ``FIT_LINES`` lines; a line counts as boilerplate if its document has a low
quality.  It is then applied to all lines of every whole text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.textblocks import IS_WORD, run_hashes, run_starts, span_hashes, spans_of, text_slices, word_spans
from linkrank.llm.toxicity import not_held_out
from linkrank.sources.tables import read_table

MIN_WORDS, REPEAT_WORDS, MOST_REPEATED = 50, 3, 0.5
CONTENT_SHARE = 0.5
FIT_ROWS, FIT_LINES = 3_000, 64

IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True
IS_CAPITAL = np.zeros(256, bool)
IS_CAPITAL[65:91] = True
IS_DIGIT = np.zeros(256, bool)
IS_DIGIT[48:58] = True
IS_MARK = np.zeros(256, bool)
IS_MARK[list(b"!?/\\@=_{}[]()~^+-:;")] = True
#: Bytes that begin a code point.
IS_POINT = np.ones(256, bool)
IS_POINT[0x80:0xC0] = False

FEATURES = ["constant", "symbols", "capitals", "digits", "marks", "repeated words", "copy of a line", "few words", "long words", "ends a sentence"]
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _sums(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many flags are set within each span."""
    total = spans_of(flags)
    return total[ends] - total[starts]


def _repeats(owner: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether its owner has it more than once, and whether it had it before."""
    order = np.lexsort((keys, owner))
    same = (owner[order][1:] == owner[order][:-1]) & (keys[order][1:] == keys[order][:-1])
    later = np.zeros(len(keys), bool)
    later[order[1:]] = same
    twice = later.copy()
    twice[order[:-1]] |= same
    return twice, later


def describe_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Counts of the texts, and the features, words, numbers and owners of their lines that hold a word."""
    word_start, word_end, word_at = word_spans(data, offsets)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(word_at))
    breaks = np.flatnonzero(data == 10)
    line = np.searchsorted(breaks, word_start)
    low = np.flatnonzero(np.append(True, (line[1:] != line[:-1]) | (owner[1:] != owner[:-1]))[: len(line)])
    words = np.diff(np.append(low, len(line)))
    doc, line = owner[low], line[low]
    starts = np.maximum(offsets[doc], np.append(0, breaks + 1)[line])
    ends = np.minimum(offsets[doc + 1], np.append(breaks, len(data))[line])
    number = line - np.searchsorted(breaks, offsets[doc])

    repeated = np.zeros(len(word_start), bool)
    runs = run_hashes(span_hashes(data, word_start, word_end), REPEAT_WORDS)
    at = np.flatnonzero(run_starts(word_at, REPEAT_WORDS))
    twice = at[_repeats(owner[at], runs[at])[0]] if len(at) else at
    for shift in range(REPEAT_WORDS):
        repeated[twice + shift] = True
    copied = _repeats(doc, span_hashes(data, starts, ends))[1]

    texts = (offsets[:-1], offsets[1:])
    counts = [
        np.diff(word_at),
        _sums(IS_WORD[data] & IS_POINT[data], *texts),
        _sums(IS_SYMBOL[data], *texts),
        np.bincount(doc[copied], minlength=len(offsets) - 1),
        _sums(repeated, word_at[:-1], word_at[1:]),
    ]

    size = np.maximum(1, _sums(IS_WORD[data], starts, ends))
    last = data[word_end[low + words - 1] - 1]
    features = [
        np.ones(len(starts)),
        *(np.minimum(1, 5 * _sums(kind[data], starts, ends) / size) for kind in (IS_SYMBOL, IS_CAPITAL, IS_DIGIT, IS_MARK)),
        _sums(repeated, low, low + words) / words,
        copied,
        1 / words,
        np.minimum(1, size / words / 20),
        np.isin(last, np.frombuffer(b".!?", np.uint8)),
    ]
    return np.stack(counts, axis=1), np.stack(features, axis=1).astype(np.float64), words, number, doc


class LineField:
    """A chain over lines: weights of the features for boilerplate, and scores of label pairs."""

    def __init__(self, weights: np.ndarray, pairs: np.ndarray):
        self.weights, self.pairs = weights, pairs

    def decode(self, features: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """The likeliest labels (True: boilerplate) of all chains; ``doc`` tells where a new one begins."""
        score = (features @ self.weights).tolist()
        begins = np.append(True, doc[1:] != doc[:-1]).tolist() if len(doc) else []
        (cc, cb), (bc, bb) = self.pairs.tolist()
        content = boilerplate = 0.0
        came_from = []
        for new, own in zip(begins, score):
            if new:
                came_from.append((content < boilerplate, content < boilerplate))
                content, boilerplate = 0.0, own
                continue
            to_content, to_boilerplate = content + cc < boilerplate + bc, content + cb < boilerplate + bb
            came_from.append((to_content, to_boilerplate))
            content, boilerplate = (
                boilerplate + bc if to_content else content + cc,
                (boilerplate + bb if to_boilerplate else content + cb) + own,
            )
        labels = np.zeros(len(score), bool)
        label = content < boilerplate
        for i in range(len(score) - 1, -1, -1):
            labels[i] = label
            label = came_from[i][label]
        return labels

    @classmethod
    def fit(cls, features: np.ndarray, size: np.ndarray, labels: np.ndarray, steps: int = 150) -> "LineField":
        """Maximise the likelihood of chains whose lines all have the chain's label.

        ``features`` has the lines of all chains one after another; ``size`` is the length of each
        chain, longest first.
        """
        count, chain = features.shape[1], np.repeat(np.arange(len(size)), size)
        place = np.arange(len(chain)) - np.repeat(spans_of(size)[:-1], size)
        alive = [int((size > t).sum()) for t in range(size[0])]
        later = place > 0
        same = np.bincount(labels[chain[later]].astype(int), minlength=2)
        weights, pairs = np.zeros(count), np.zeros((2, 2))
        mean, spread = np.zeros(count + 4), np.zeros(count + 4)
        own = np.ones((size[0], len(size), 2))
        for step in range(1, steps + 1):
            own[place, chain, 1] = np.exp(np.clip(features @ weights, -30, 30))
            link = np.exp(pairs)
            ahead, behind = own.copy(), np.ones_like(own)
            for t, n in enumerate(alive[1:], 1):
                ahead[t, :n] *= ahead[t - 1, :n] @ link
                ahead[t, :n] /= ahead[t, :n].sum(axis=1, keepdims=True)
            for t, n in reversed(list(enumerate(alive[1:]))):
                behind[t, :n] = (own[t + 1, :n] * behind[t + 1, :n]) @ link.T
                behind[t, :n] /= behind[t, :n].sum(axis=1, keepdims=True)
            both = (ahead * behind)[place, chain]
            likely = both[:, 1] / both.sum(axis=1)
            at = place[later], chain[later]
            joint = ahead[at[0] - 1, at[1], :, None] * link * (own[at] * behind[at])[:, None, :]
            joint = (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            slope = np.append((labels[chain] - likely) @ features, np.diag(same) - joint) / len(chain)
            slope -= 1e-4 * np.append(weights, pairs)
            mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
            move = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
            weights, pairs = weights + move[:count], pairs + move[count:].reshape(2, 2)
        return cls(weights, pairs)


def fit_line_field(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> LineField:
    """Fit on up to ``fit_rows`` documents that have a quality label, chosen by a hash of their id.

    A document with several labels counts once, as of low quality if one of them says so.
    Without any labels, all lines count as content.
    """
    labelled = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text", F.xxhash64("doc_id", "text").alias("order"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_slices(batch.column(1)):
                _, features, _, _, doc = describe_lines(data, offsets)
                at = np.searchsorted(doc, np.arange(end - start + 1))
                lists = [features[a : min(b, a + FIT_LINES)].ravel() for a, b in zip(at, at[1:])]
                head = [batch.column(0).slice(start, end - start).cast(pa.int32()), batch.column(2).slice(start, end - start)]
                yield pa.RecordBatch.from_arrays([*head, pa.array(lists, pa.list_(pa.float64()))], ["quality", "order", "features"])

    # At most fit_rows * FIT_LINES lines of a few numbers each: some ten MB.
    sample = rows.mapInArrow(extract, "quality int, order long, features array<double>").where("size(features) > 0").collect()
    if not sample:
        return LineField(-np.eye(len(FEATURES))[0], np.zeros((2, 2)))
    sample.sort(key=lambda r: (-len(r["features"]), r["order"], r["quality"]))  # the same field whatever order rows arrive in
    lines = np.concatenate([r["features"] for r in sample]).reshape(-1, len(FEATURES))
    size = np.array([len(r["features"]) // len(FEATURES) for r in sample])
    return LineField.fit(lines, size, np.array([r["quality"] < 1 for r in sample], float))


def label_lines(docs: DataFrame, field: LineField) -> DataFrame:
    """Per document: ``doc_id``, its counts, ``boilerplate_lines``, ``content_share``, ``base_failed`` and ``kept``.

    ``boilerplate_lines`` are the numbers (from 0) of the lines labelled so; lines without
    a word have no label.  ``content_share`` is the share of words on content lines.
    A null, empty or blank text has no words, so it fails the base rules and has the
    share 0.  Repeated rows and ids are judged one by one; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_slices(batch.column(1)):
                counts, features, words, number, doc = describe_lines(data, offsets)
                bad = shared.value.decode(features, doc)
                on_content = np.bincount(doc, words * ~bad, minlength=end - start)
                lines = pa.ListArray.from_arrays(
                    pa.array(spans_of(np.bincount(doc[bad], minlength=end - start)), pa.int32()), pa.array(number[bad].astype(np.int32))
                )
                columns = [pa.array(c.astype(np.int64)) for c in counts.T]
                share = pa.array(on_content / np.maximum(1, counts[:, 0]))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), *columns, lines, share], names)

    names = ["doc_id", *COUNTS, "boilerplate_lines", "content_share"]
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {', '.join(c + ' long' for c in COUNTS)}, boilerplate_lines array<int>, content_share double"
    judged = docs.select("doc_id", F.col("text").cast("string")).mapInArrow(judge, schema)
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("content_share") >= CONTENT_SHARE))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document; a quarter of the labelled ones is held out from fitting."""
    docs = read_table(spark, data_dir, "documents")
    field = fit_line_field(docs, read_table(spark, data_dir, "labels").where(not_held_out()))
    judged = label_lines(docs, field)
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "content_share")
