"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  A run of three letters is the product
of their vectors, each turned by its place in the run.  A language's prototype is the
sum of the vectors of all runs in its texts, and a text gets the language whose
prototype has the largest cosine with the text's own sum.

Sums are linear, so a text's dot product with a prototype is the sum over its runs of
what each run has with it.  These products are worked out once for all runs, and no
text's vector is ever built.  As random vectors are nearly orthogonal, the length of a
text's vector is taken from its run counts alone.

Letters are lower-cased; accents count.  Every other character is a word boundary, and
runs of boundaries count as one.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.textblocks import text_slices
from linkrank.llm.toxicity import not_held_out
from linkrank.sources.tables import read_table

DIMENSIONS = 2048
#: Letters share this many codes; code 0 is the boundary.
CODES = 64
UNKNOWN = "und"
EDGE = [pa.scalar(x, pa.large_string()) for x in ("", " ")]


@functools.cache
def _letter_codes() -> np.ndarray:
    """A code for each character: a-z have their own, others share the rest by number."""
    codes = np.zeros(sys.maxunicode + 1, np.uint8)
    for c in range(len(codes)):
        if chr(c).isalpha():
            low = ord(chr(c).lower()[0])
            codes[c] = low - 96 if 97 <= low <= 122 else 27 + low % (CODES - 27)
    return codes


def run_vectors() -> Iterator[tuple[slice, np.ndarray]]:
    """The vectors of all runs of three codes, as rows; those with the same first code come together."""
    letters = np.random.default_rng(3).choice(np.array([-1, 1], np.int8), (CODES, DIMENSIONS))
    first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
    pairs = (second[:, None] * letters[None]).reshape(-1, DIMENSIONS)
    for code in range(CODES):
        yield slice(code * CODES**2, (code + 1) * CODES**2), (first[code] * pairs).astype(np.float32)


def letter_runs(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """For slices of texts: the text of each run of three, its number, and how many texts there are."""
    column = pc.binary_join_element_wise(EDGE[0], column.fill_null("").cast(pa.large_string()), *EDGE)
    for _, _, data, offsets in text_slices(column, 1 << 20):
        head = (data & 0xC0) != 0x80  # first byte of each character
        points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        codes = _letter_codes()[points]
        at = np.append(0, np.cumsum(head))[offsets]
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(at))
        first = np.zeros(len(codes), bool)
        first[at[:-1][at[:-1] < len(codes)]] = True
        keep = codes > 0
        keep[1:] |= (codes[:-1] > 0) | first[1:]
        keep[:1] = True
        codes, owner = codes[keep].astype(np.int64), owner[keep]
        runs = (codes[:-2] * CODES + codes[1:-1]) * CODES + codes[2:]
        same = (owner[:-2] == owner[2:]) & (runs > 0)
        yield owner[:-2][same], runs[same], len(offsets) - 1


class LanguageProfiles:
    """Names of languages, and what each run of letters adds to a text's product with each prototype."""

    def __init__(self, names: list[str], counts: np.ndarray):
        """``counts``: for each language, how often each run occurs in its texts."""
        self.names = names
        share = (counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)
        prototypes = np.zeros((len(names), DIMENSIONS), np.float32)
        for runs, vectors in run_vectors():
            prototypes += share[:, runs] @ vectors
        prototypes /= np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-12)
        self.products = np.concatenate([vectors @ prototypes.T for _, vectors in run_vectors()])

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """Each text's language and its cosine, cut to 0 and 1; texts without letters are unknown."""
        names, scores = [], []
        for owner, runs, n in letter_runs(column):
            dots = np.stack([np.bincount(owner, p[runs], n) for p in self.products.T], axis=1) if self.names else np.zeros((n, 1))
            keys = np.sort(owner * CODES**3 + runs)
            new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
            squares = np.bincount(keys[new] // CODES**3, np.square(np.diff(np.append(new, len(keys))), dtype=np.float64), n)
            best = dots.argmax(axis=1)
            cosine = dots[np.arange(n), best] / np.sqrt(np.maximum(squares, 1) * DIMENSIONS)
            names += [self.names[b] if s and self.names else UNKNOWN for b, s in zip(best, squares)]
            scores.append(np.where(squares > 0, np.clip(cosine, 0, 1), 0))
        return names, np.concatenate(scores or [np.zeros(0)])


def learn_languages(docs: DataFrame) -> LanguageProfiles:
    """Prototypes from the texts of all rows of ``docs`` that have a ``lang``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, done = np.array(batch.column(0).to_pylist(), object), 0
            for owner, runs, n in letter_runs(batch.column(1)):
                own = langs[done : done + n]
                done += n
                for lang in set(own):
                    found = np.bincount(runs[(own == lang)[owner]], minlength=CODES**3)
                    total[lang] = total.get(lang, 0) + found
        for lang, counts in total.items():
            runs = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(runs), pa.string()), pa.array(runs), pa.array(counts[runs])], ["lang", "run", "n"])

    rows = docs.where("lang is not null and text is not null").select(F.col("lang").cast("string").alias("lang"), "text")
    counted = rows.mapInArrow(count, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))
    table = counted.toPandas()  # at most one row for each language and run
    names = sorted(table["lang"].unique())
    counts = np.zeros((len(names), CODES**3))
    counts[np.searchsorted(names, table["lang"]), table["run"]] = table["n"]
    return LanguageProfiles(names, counts)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """doc_id, lang_pred and score of every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast((profiles.names, profiles.products))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = LanguageProfiles.__new__(LanguageProfiles)
        known.names, known.products = shared.value
        for batch in batches:
            names, scores = known.predict(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(predict, "doc_id long, lang_pred string, score double")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a quarter is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    found = identify_languages(docs, learn_languages(docs.where(not_held_out())))
    return found.select("doc_id", F.coalesce(~not_held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")
