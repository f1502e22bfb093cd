"""Exact duplicates, near duplicates, repeated passages and repeated strings against plain loops."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from linkrank.llm.exact_duplicates import find_exact_duplicates
from linkrank.llm.repeated_passages import remove_repeated_passages
from linkrank.llm.repeated_strings import MOST_STRETCHES, STRETCH, remove_repeated_strings, split_anchors
from tests.llm.rows import odd_texts, prose, table

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def shingles(text, k):
    lower = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
    w = WORD.findall((text or "").encode().translate(lower))
    return {tuple(w[i : i + k]) for i in range(len(w) - k + 1)} if len(w) >= k else ({tuple(w)} if w else set())


def texts_just_below_the_limit():
    """130 texts that share 85 % of their words, so 74 % of their shingles; each tenth has a near copy."""
    core = prose(340, 8, 10**6)
    own = [f"{core} {prose(60, 100 + i, 10**6)}" for i in range(130)]
    return own + [f"{t} end{i}" for i, t in enumerate(own) if i % 10 == 0]


def test_repeated_passages_equal_a_plain_loop(spark):
    texts, length = odd_texts(), 20
    words = [WORD.findall((t or "").encode()) for t in texts]
    first = {}
    for i, w in enumerate(words):
        for j in range(len(w) - length + 1):
            first.setdefault(tuple(w[j : j + length]), (i, j))
    expected = {}
    for i, w in enumerate(words):
        gone = set()
        for j in range(len(w) - length + 1):
            if first[tuple(w[j : j + length])] != (i, j):
                gone.update(range(j, j + length))
        left = b" ".join(x for j, x in enumerate(w) if j not in gone)
        expected[i] = (len(w), len(gone), hashlib.sha256(left).hexdigest())
    rows = remove_repeated_passages(table(spark, texts), length).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == expected


@pytest.mark.parametrize("length, most", [(64, MOST_STRETCHES), (400, MOST_STRETCHES), (400, 3)])
def test_repeated_strings_equal_a_plain_loop(spark, length, most):
    shared = [prose(60, 70), prose(110, 71)]  # about 300 and 550 bytes, each in surroundings of its own
    docs = odd_texts() + [f"{prose(80, 200 + i)} {shared[i % 2]} {prose(80, 300 + i)}" for i in range(24)]
    texts = [(t or "").encode() for t in docs]
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    expected = {}
    for number, t in enumerate(texts):
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        left = bytes(x for x, g in zip(t, gone) if not g)
        expected[number] = (len(t), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(left).hexdigest())
    rows = remove_repeated_strings(table(spark, docs), length, most).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == expected


def test_few_stretches_share_an_anchor(spark):
    # Made-up stretches around one passage of 300 bytes, all under one anchor.
    passage = prose(70, 80)[:300]
    texts = [(prose(30, 400 + i)[:100] + passage + prose(30, 500 + i)[:100]).encode() for i in range(40)]
    rows = [(0, 5, 0, [i], [0], 100, 0, t) for i, t in enumerate(texts)]
    few, equal = split_anchors(spark.createDataFrame(rows, STRETCH), 400, 0, most=4)
    assert few.groupBy("anchor").count().agg(F.max("count")).first()[0] <= 4
    assert few.count() >= 40 and equal.count() == 0


def test_exact_duplicates_over_arriving_files(spark, scratch):
    texts, folder = odd_texts(), f"{scratch}/run"
    table(spark, texts[:8]).coalesce(1).write.parquet(f"file://{scratch}/docs")
    first = find_exact_duplicates(spark, f"file://{scratch}/docs", folder).collect()
    assert sum(r.kept for r in first) == len({t or "" for t in texts[:8]})
    ids = [*range(8, len(texts)), 5, None]  # the last two repeat a row and its text
    table(spark, [*texts[8:], texts[5], texts[5]], ids).coalesce(1).write.mode("append").parquet(f"file://{scratch}/docs")
    rows = find_exact_duplicates(spark, f"file://{scratch}/docs", folder).collect()
    every = [*enumerate(texts), (5, texts[5]), (None, texts[5])]
    size = Counter(t or "" for _, t in every)
    largest = {}
    for i, t in every:
        largest[t or ""] = max(largest.get(t or "", -1), -1 if i is None else i)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == Counter(
        (i, largest[t or ""], size[t or ""], hashlib.sha256((t or "").encode()).hexdigest()) for i, t in every
    )
    assert sum(r.kept for r in rows) == len(size)
