"""Line labels, spelling variants and whitening against plain loops; all rows are made up for the tests."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrank.llm.line_quality import FEATURES, LineField, fit_line_field, label_lines
from linkrank.llm.spelling_variants import cheapest_apart, group_spellings, letter_runs
from linkrank.llm.whitening import whiten
from tests.llm.rows import odd_texts, prose, table


def plain_counts(text):
    text = text or ""
    word = "[^\x20\x09-\x0d]+"
    words = re.findall(word, text)
    lines = [x for x in text.split("\n") if re.search(word, x)]
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + j for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for j in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_line_counts_equal_plain_loops(spark):
    texts = [*odd_texts(), "a b c\n\n a b c\na b c\n", "\n\nx # x\r\nx # x\r\n\n", "one\n", "é # ü\né # ü", "\n"]
    rows = label_lines(table(spark, texts), LineField(np.zeros(len(FEATURES)), np.zeros((2, 2)))).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert got == {i: plain_counts(t) for i, t in enumerate(texts)}
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) for r in rows)


def test_viterbi_finds_the_best_of_all_label_sequences():
    random = np.random.default_rng(3)
    field = LineField(random.normal(size=4), random.normal(size=(2, 2)))
    features, doc = random.normal(size=(21, 4)), np.repeat([0, 1, 2, 5], [8, 1, 7, 5])
    labels = field.decode(features, doc)
    for d in set(doc):
        own = features[doc == d] @ field.weights

        def score(y):
            return sum(s for s, b in zip(own, y) if b) + sum(field.pairs[a, b] for a, b in zip(y, y[1:]))

        assert tuple(labels[doc == d].astype(int)) == max(itertools.product((0, 1), repeat=len(own)), key=score)


def test_lines_of_unseen_documents_are_told_apart(spark):
    def line(i, bad):
        return " ".join(w + "%#" * bad for w in prose(12, i).split()) + "."

    texts = ["\n".join(line(10 * i + j, i % 2) for j in range(8)) for i in range(60)]
    half = "\n".join([line(9001, 0), line(9002, 0), "", line(9003, 1), line(9004, 0), line(9005, 0), line(9006, 0)])
    docs = table(spark, [*texts, half, None, ""])
    labels = spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(40)] + [(None, 1, 0), (1, None, 0)], "doc_id long, quality int, toxic int")
    rows = {r.doc_id: r for r in label_lines(docs, fit_line_field(docs, labels)).collect()}
    assert all(rows[i].kept == (i % 2 == 0) for i in range(60))
    assert rows[60].kept and set(rows[60].boilerplate_lines) <= {3}
    assert rows[61].base_failed and rows[62].content_share == 0
    empty = docs.limit(0)
    assert label_lines(empty, fit_line_field(empty, labels)).count() == 0


def test_cheapest_pair_of_bigrams_that_do_not_overlap():
    pick = random.Random(4)
    for _ in range(200):
        places, costs = pick.sample(range(9), 4), [pick.randrange(20) for _ in range(4)]
        pairs = [(a, b) for a in range(4) for b in range(a) if abs(places[a] - places[b]) > 1]
        a, b = cheapest_apart(places, costs)
        assert abs(places[a] - places[b]) > 1 and costs[a] + costs[b] == min(costs[a] + costs[b] for a, b in pairs)


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spellings_equal_all_pairs(spark):
    pick = random.Random(8)
    words = ["aaaaaa", "aaaaaaa", "abababab", "ababababa", "señores", "senores", "x" * 900, "x" * 901]
    words += ["".join(pick.choice("abé") for _ in range(pick.randrange(4, 9))) for _ in range(400)]
    counts = {w: pick.choice([1, 2, 3, 4, 7, 15, 40]) for w in words}
    known = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: sorted((v for v in known if one_apart(w, v)), key=lambda v: (-known[v], v)) for w in known}
    form = {w: v[0] for w, v in near.items() if v and known[v[0]] >= 2 * known[w]}

    def root(w):
        return root(form[w]) if w in form else w

    docs = table(spark, [" ".join([w] * n) for w, n in counts.items()] + [None, "", "42 !"])
    rows = group_spellings(letter_runs(docs)).collect()
    assert {tuple(r) for r in rows} == {(w, form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()}
    assert len(rows) == len(known) and len(form) > 50
    assert group_spellings(letter_runs(docs.limit(0))).count() == 0


@pytest.mark.parametrize("kind", ["float", "long"])
def test_whitening_equals_one_eigendecomposition(spark, kind):
    random = np.random.default_rng(5)
    x = (random.normal(size=(3000, 12)) @ random.normal(size=(12, 12)) * 20).round() + 1000
    x[:, 11] = x[:, 0]  # one direction has no variance
    rows = [(i % 50, "other", list(map(int if kind == "long" else float, v))) for i, v in enumerate(x)]
    rows += [(None, None, None), (7, "a", [1] * 3 if kind == "long" else [1.0] * 3), (8, "b", [None] + rows[0][2][1:]), (9, "c", [])]
    if kind == "float":
        rows += [(5, "d", [float("nan")] * 12), (6, "e", [float("inf")] + [0.0] * 11)]
    white = whiten(spark.createDataFrame(rows, f"vec_id long, n string, embedding array<{kind}>")).collect()
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(0)) @ axes[:, :0:-1] / np.sqrt(values[:0:-1])
    deviation = np.square(3000 * x - x.sum(0)).sum(1)
    got = sorted((r.deviation, r.vec_id, *np.abs(r.whitened)) for r in white)
    plain = sorted((d, i % 50, *np.abs(e)) for i, (d, e) in enumerate(zip(deviation, expected)))
    assert {r.n for r in white} == {3000} and np.allclose(got, plain, rtol=1e-6, atol=1e-6)
    assert np.allclose(white[0].explained, values[:0:-1] / values.sum()) and white[0].identity_error < 1e-8


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0])], "vec_id long, embedding array<double>")
    assert [(r.vec_id, r.deviation, r.whitened) for r in whiten(same).orderBy("vec_id").collect()] == [(1, 0.0, []), (2, 0.0, [])]
    assert whiten(same.limit(0)).columns == whiten(same).columns and whiten(same.where(F.lit(False))).count() == 0
