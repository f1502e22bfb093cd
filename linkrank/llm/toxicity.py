"""Toxicity scores by a factorization machine over hashed terms.

A text's terms are its words without punctuation, A-Z lower-cased, and the first
bytes of its longer words, which catches inflected and compound forms.  Terms are
hashed to ``2 ** TERM_BITS`` numbers, of which the ``KEPT_TERMS`` that tell the labels
apart best have a weight and a factor vector.  The score adds the weights of a text's
terms and the products of the factors of all pairs of terms.  So a term may count for
more next to another one.

The machine is fitted on at most ``fit_rows`` labelled documents, chosen by a hash of
their id, in one task.  It is then applied to every whole text.  A null or empty text
has no terms and gets the score that the labels' share of toxic rows suggests.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.textblocks import LOWER, span_hashes, spans_of, text_slices
from linkrank.sources.tables import read_table

TERM_BITS, FACTORS = 18, 4
PREFIXES = (6, 8)
FIT_ROWS = 12_000
THRESHOLD = 0.3
KEPT_TERMS = 1000

IS_LETTER = np.zeros(256, bool)
IS_LETTER[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def terms(column: pa.Array, kept: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of texts: term numbers, their values, and where each text's terms begin.

    A value grows with the root of the term's share of the text's words.  ``kept`` marks
    the terms to return; without it, all are.
    """
    for _, _, data, offsets in text_slices(column, 1 << 20):
        data = LOWER[data]
        inside = np.append(IS_LETTER[data], False)
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        cuts = offsets[:-1]
        first[cuts] = inside[cuts]
        last = inside[:-1] & ~inside[1:]
        last[cuts[cuts > 0] - 1] = inside[cuts[cuts > 0] - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        doc = np.searchsorted(offsets, starts, side="right") - 1
        keys = []
        for size in (0, *PREFIXES):
            some = np.flatnonzero(ends - starts > size)
            low = starts[some]
            number = span_hashes(data, low, low + size if size else ends) + np.uint64(size) >> np.uint64(64 - TERM_BITS)
            if kept is not None:
                known = kept[number.astype(np.int64)]
                some, number = some[known], number[known]
            keys.append((doc[some].astype(np.uint64) << np.uint64(32)) | number)
        keys = np.sort(np.concatenate(keys))
        new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
        count = np.diff(np.append(new, len(keys)))
        owner = (keys[new] >> np.uint64(32)).astype(np.int64)
        words = np.bincount(doc, minlength=len(offsets) - 1)
        values = (10 * np.sqrt(count / np.maximum(words[owner], 20))).astype(np.float32)
        yield (keys[new] & np.uint64(0xFFFFFFFF)).astype(np.int64), values, np.searchsorted(owner, np.arange(len(offsets)))


def _sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sums of the stretches of ``values`` that begin at ``at``; an empty one gives 0."""
    out = np.zeros((len(at) - 1, *values.shape[1:]), np.float32)
    full = np.flatnonzero(at[1:] > at[:-1])
    if len(full):
        out[full] = np.add.reduceat(values, at[full], axis=0)
    return out


class FactorizationMachine:
    """A constant, and a weight and factors for each kept term."""

    def __init__(self, constant: float, kept: np.ndarray, table: np.ndarray):
        self.constant, self.table = constant, table
        self.kept = np.zeros(1 << TERM_BITS, bool)
        self.kept[kept] = True
        self.row = np.zeros(1 << TERM_BITS, np.int32)
        self.row[kept] = np.arange(len(kept))

    def margins(self, rows: np.ndarray, values: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The output for each text before the logistic function, and its factor sums."""
        parts = self.table[rows] * values[:, None]
        sums = _sums(parts, at)
        squares = _sums(np.square(parts[:, 1:]).sum(axis=1), at)
        return self.constant + sums[:, 0] + 0.5 * (np.square(sums[:, 1:]).sum(axis=1) - squares), sums[:, 1:]

    def scores(self, column: pa.Array) -> np.ndarray:
        margins = [self.margins(self.row[t], x, at)[0] for t, x, at in terms(column, self.kept)]
        return _logistic(np.concatenate(margins or [np.zeros(0)]).astype(np.float64))

    @classmethod
    def fit(cls, terms: np.ndarray, values: np.ndarray, at: np.ndarray, labels: np.ndarray, rounds: int = 15) -> "FactorizationMachine":
        """Keep the terms that separate the labels, then minimise the logistic loss in scaled gradient steps."""
        toxic, size = max(1.0, labels.sum()), 1 << TERM_BITS
        clean = max(1.0, len(labels) - labels.sum())
        inside = np.bincount(terms[np.repeat(labels, np.diff(at)) > 0], minlength=size)
        total = np.bincount(terms, minlength=size)
        apart = (inside / toxic - (total - inside) / clean) / np.sqrt((total + 1) / len(labels) * (1 / toxic + 1 / clean))
        kept = np.sort(np.argsort(-np.abs(apart), kind="stable")[:KEPT_TERMS])
        random, share = np.random.default_rng(7), toxic / (toxic + clean)
        table = random.normal(0, 0.05, (len(kept), FACTORS + 1)).astype(np.float32)
        table[:, 0] = 0
        machine, seen = cls(float(np.log(share / (1 - share))), kept, table), np.full(table.shape, 1e-4, np.float32)
        own = machine.kept[terms]
        at = np.append(0, np.cumsum(own))[at]
        all_rows, values = machine.row[terms[own]], values[own]
        for _ in range(rounds):
            for texts in np.array_split(random.permutation(len(labels)), max(1, len(labels) // 200)):
                count = at[texts + 1] - at[texts]
                begin = spans_of(count)
                index = np.arange(begin[-1]) + np.repeat(at[texts] - begin[:-1], count)
                rows, x = all_rows[index], values[index, None]
                margin, sums = machine.margins(rows, values[index], begin)
                slope = np.repeat(_logistic(margin) - labels[texts], count)[:, None] * x
                slope = np.hstack([slope, slope * (np.repeat(sums, count, axis=0) - table[rows, 1:] * x)])
                step = np.stack([np.bincount(rows, s, len(kept)) for s in slope.T], axis=1).astype(np.float32)
                step += 1e-2 * table * (np.bincount(rows, minlength=len(kept)) > 0)[:, None]
                seen += np.square(step)
                table -= 0.05 * step / np.sqrt(seen)
        return machine


def _logistic(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> FactorizationMachine:
    """Fit on up to ``fit_rows`` documents that have a label; a document with several labels counts once, as their largest."""
    labelled = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text", F.xxhash64("doc_id", "text").alias("order"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for t, x, at in terms(batch.column(1)):
                n = len(at) - 1
                arrays = [pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(v)) for v in (t.astype(np.int32), x)]
                head = [batch.column(0).slice(done, n).cast(pa.int32()), batch.column(2).slice(done, n)]
                yield pa.RecordBatch.from_arrays([*head, *arrays], ["toxic", "order", "terms", "x"])
                done += n

    def fit(group: pa.Table) -> pa.Table:
        group = group.take(pc.sort_indices(group["order"])).combine_chunks()  # the same model whatever order rows arrive in
        t, x = (group[c].combine_chunks() for c in ("terms", "x"))
        at = spans_of(pc.list_value_length(t).to_numpy())
        machine = FactorizationMachine.fit(
            t.flatten().to_numpy().astype(np.int64), x.flatten().to_numpy(), at, group["toxic"].to_numpy().astype(np.float32)
        )
        kept = np.flatnonzero(machine.kept).tolist()
        weights = pa.array([machine.table.tobytes()], pa.binary())
        return pa.table({"constant": [machine.constant], "kept": pa.array([kept], pa.list_(pa.int32())), "weights": weights})

    features = rows.mapInArrow(extract, "toxic int, order long, terms array<int>, x array<float>").withColumn("model", F.lit(1))
    fitted = features.groupBy("model").applyInArrow(fit, "constant double, kept array<int>, weights binary").first()
    if fitted is None:
        return FactorizationMachine(-5.0, np.zeros(1, np.int64), np.zeros((1, FACTORS + 1), np.float32))
    kept, table = np.array(fitted["kept"]), np.frombuffer(fitted["weights"], np.float32).reshape(-1, FACTORS + 1)
    return FactorizationMachine(fitted["constant"], kept, table)


def score_toxicity(docs: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """``docs`` with a column ``toxicity`` from 0 to 1; a column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(pa.Array.from_pandas(texts, type=pa.large_string())))

    return docs.withColumn("toxicity", score(F.col("text").cast("string")))


def not_held_out() -> F.Column:
    """Rows a classifier may learn from: three in four, by the CRC-32 of the id's text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 != 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a quarter of the labelled ones is held out from fitting."""
    docs = read_table(spark, data_dir, "documents")
    machine = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(not_held_out()))
    scored = score_toxicity(docs.select("doc_id", "text"), machine)
    held_out = F.coalesce(~not_held_out(), F.lit(False))
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted")
    )
