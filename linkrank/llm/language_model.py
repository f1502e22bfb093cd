"""Stupid-backoff scores of documents under the n-gram counts of all other documents.

A word's score is the count of the three words that end in it, divided by the count of
the two before it; where the three never occur elsewhere, 0.4 times the same for two
words, then 0.16 times the word's share of all words.  A document's own n-grams are
taken out of every count, so text that occurs nowhere else doesn't score well; a word
that occurs in no other document counts as half an occurrence.

The counts form tables partitioned by hash.  Chunks of documents send them their
distinct n-grams with local counts and get the totals of the same n-grams back, which
are joined to the words in place and summed for each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.keylists import MESSAGE, distinct, expand, key_ranges, message_table, squeeze
from linkrank.llm.textblocks import LOWER, mix, run_hashes, run_starts, span_hashes, text_slices, word_spans
from linkrank.session import run_folder
from linkrank.sources.tables import read_table

CHUNK_BYTES, RANGE_WORDS = 8 << 20, 1 << 20
ORDER, BACKOFF = 3, 0.4
#: Bits of an n-gram's key; two of a billion n-grams share one with a chance of a few percent.
KEY_BITS = 60

#: ``log_sum`` lacks the division by the number of all words, which ``n_single`` words need.
SUMS = "doc_id long, n_words long, log_sum double, n_single long"


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, chunk and the text compressed on its own, so that texts are light to shuffle."""
    for batch in batches:
        texts = [t or b"" for t in batch["text"].to_pylist()]
        packed = [len(t).to_bytes(8, "little") + pa.compress(t, codec="zstd", asbytes=True) for t in texts]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["chunk"], pa.array(packed, pa.binary())], ["doc_id", "chunk", "packed"])


def _unpacked(column: pa.ChunkedArray) -> pa.Array:
    texts = [pa.decompress(t[8:], int.from_bytes(t[:8], "little"), codec="zstd", asbytes=True) for t in column.to_pylist()]
    return pa.array(texts, pa.large_binary())


class _Ngrams:
    """The n-grams of a chunk's documents: keys by order, and each word's place in them."""

    def __init__(self, docs: pa.Table):
        self.doc_ids, self.chunk = docs["doc_id"], docs["chunk"][0].as_py()
        parts: list[list[np.ndarray]] = [[] for _ in range(ORDER)]
        counts = []
        for _, _, data, offsets in text_slices(_unpacked(docs["packed"])):
            data = LOWER[data]
            starts, ends, at = word_spans(data, offsets)
            words = span_hashes(data, starts, ends)
            counts.append(np.diff(at))
            for n in range(1, ORDER + 1):
                keys = np.zeros(len(words), np.uint64)  # 0: the text ends before n words
                runs = run_hashes(words, n, seed=2 * n + 1) >> np.uint64(64 - KEY_BITS)
                keys[: len(runs)] = runs
                keys[~run_starts(at, n)] = 0
                parts[n - 1].append(keys)
        self.n_words = np.concatenate(counts)
        self.keys = [np.concatenate(p) for p in parts]
        self.owner = np.repeat(np.arange(len(self.n_words)), self.n_words)

    def tables(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each order, the distinct keys and their counts in this chunk."""
        out = []
        for keys in self.keys:
            keys = np.sort(keys)
            first = distinct(keys)
            out.append((keys[first], np.diff(np.append(first, len(keys)))))
        return out

    def elsewhere(self, n: int, known: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """For each word, how often the n-gram that begins there occurs in other documents."""
        keys = self.keys[n - 1]
        order = np.argsort(keys, kind="stable")  # documents stay in order within a key
        ranked, owner = keys[order], self.owner[order]
        first = np.flatnonzero(np.append(True, (ranked[1:] != ranked[:-1]) | (owner[1:] != owner[:-1])))
        own = np.diff(np.append(first, len(ranked)))
        left = totals[np.searchsorted(known, ranked[first])] - own
        out = np.empty(len(keys), np.int64)
        out[order] = np.repeat(left, own)
        out[keys == 0] = 0
        return out


def score_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, and the sum and mean of the words' log10 scores, for every row of ``docs``.

    A-Z are lower-cased.  Null texts and texts without words have 0 words, a sum of 0 and
    a null mean.  Rows that repeat an id are scored as documents of their own.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = size // CHUNK_BYTES + 1
    range_bits = int(size // 5 // RANGE_WORDS).bit_length()
    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks))  # rows without an id are spread by their texts
    placed = docs.select("doc_id", chunk.alias("chunk"), F.col("text").cast("binary").alias("text"))
    by_chunk = placed.mapInArrow(_packed, "doc_id long, chunk long, packed binary").groupBy("chunk")

    def count(group: pa.Table) -> pa.Table:
        grams, out = _Ngrams(group), []
        for part, (keys, counts) in enumerate(grams.tables()):
            for r, a, b in key_ranges(keys, KEY_BITS, range_bits):
                out.append((grams.chunk, part, r, squeeze(keys[a:b]), squeeze(counts[a:b].astype(np.uint32))))
        return message_table(out)

    def add(group: pa.Table) -> pa.Table:
        lists = [expand(x.as_py()) for x in group["data"]]
        counts = np.concatenate([expand(x.as_py(), np.uint32) for x in group["more"]]).astype(np.int64)
        keys = np.concatenate(lists)
        order = np.argsort(keys)
        first = distinct(keys[order])
        totals = np.empty(len(keys), np.uint64)
        sums = np.add.reduceat(counts[order], first)
        totals[order] = np.repeat(sums, np.diff(np.append(first, len(keys))))
        totals = np.split(totals, np.cumsum([len(x) for x in lists])[:-1])
        head = (group[c].to_pylist() for c in ("chunk", "part", "range"))
        return message_table([(*x, squeeze(t), None) for *x, t in zip(*head, totals)])

    def score(group: pa.Table, messages: pa.Table) -> pa.Table:
        names = [x.split()[0] for x in SUMS.split(", ")]
        if not group.num_rows:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.int64())], names)
        grams, counts = _Ngrams(group), []
        answers = sorted(messages.select(["part", "range", "data"]).to_pylist(), key=lambda m: (m["part"], m["range"]))
        for part, (keys, _) in enumerate(grams.tables()):
            totals = [expand(m["data"]).astype(np.int64) for m in answers if m["part"] == part]
            counts.append(grams.elsewhere(part + 1, keys, np.concatenate(totals)) if len(keys) else keys.astype(np.int64))
        logs, single = _log_scores(counts)
        sums = np.bincount(grams.owner, logs, len(grams.n_words))
        singles = np.bincount(grams.owner[single], minlength=len(grams.n_words))
        return pa.table([grams.doc_ids, pa.array(grams.n_words), pa.array(sums), pa.array(singles)], names)

    totals = by_chunk.applyInArrow(count, MESSAGE).groupBy("part", "range").applyInArrow(add, MESSAGE)
    folder = run_folder(docs.sparkSession, "language-model")
    by_chunk.cogroup(totals.groupBy("chunk")).applyInArrow(score, SUMS).write.parquet(folder)
    sums = docs.sparkSession.read.parquet(folder)
    all_words = sums.agg(F.sum("n_words")).first()[0] or 1
    log_score = F.col("log_sum") - F.col("n_single") * F.log10(F.lit(float(all_words)))
    mean = F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words"))
    return sums.select("doc_id", "n_words", log_score.alias("log_score")).withColumn("mean_log_score", mean)


def _log_scores(counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """log10 of each word's score from the counts of the n-grams that begin at each word.

    Also returns which words are scored alone; their scores are still to be divided by
    the number of all words.
    """
    score = BACKOFF ** (ORDER - 1) * np.maximum(counts[0], 0.5)
    single = np.ones(len(score), bool)
    for n in range(2, ORDER + 1):
        whole, before = counts[n - 1], counts[n - 2]
        found = np.flatnonzero(whole > 0)
        score[found + n - 1] = BACKOFF ** (ORDER - n) * whole[found] / before[found]
        single[found + n - 1] = False
    return np.log10(score), single


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document under the counts of all others."""
    return score_documents(read_table(spark, data_dir, "documents"))
