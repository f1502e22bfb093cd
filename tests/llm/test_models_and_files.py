"""Token files, language models, classifiers, decontamination and mixing."""

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from corpus_pipeline import drop_contaminated
from linkrank.llm.decontamination import find_contained_items
from linkrank.llm.language import identify_languages, learn_languages
from linkrank.llm.language_model import score_documents
from linkrank.llm.mixing import find_alpha, mix_sources, weights
from linkrank.llm.token_files import pack, tokenize_documents, unpack
from linkrank.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.rows import odd_texts, prose, table


@pytest.mark.parametrize("width", [1, 7, 8, 13, 16, 17, 32])
def test_packed_ids_come_back(width):
    ids = np.random.default_rng(1).integers(0, 1 << width, 1000, dtype=np.uint64).astype(np.uint32)
    packed = pack(ids, width)
    assert len(packed) == -(-1000 * width // 8)
    assert (unpack(packed, width, 0, 1000) == ids).all()
    assert (unpack(packed, width, 333, 777) == ids[333:777]).all()
    assert len(unpack(packed, width, 5, 5)) == 0


def test_token_files_hold_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [*odd_texts(), "It's 12,5. <|endoftext|> <|ENDOFTEXT|> we'll.. a.b. ΑΣ. ,'s 'S", "end."]
    start, expected = 0, []
    for i, t in enumerate(texts):
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, tokenize_documents(spark, table(spark, texts), path).collect())) == expected


def test_language_model_equals_counting(spark):
    texts = [*odd_texts(), prose(50, 8, 20), prose(60, 9, 20)]
    lower = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
    words = [re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().translate(lower)) for t in texts]
    own = [Counter(tuple(w[i : i + n]) for n in (1, 2, 3) for i in range(len(w) - n + 1)) for w in words]
    total = sum(own, Counter())
    scale = sum(map(len, words))
    for r in score_documents(table(spark, texts)).collect():
        w, mine, expected = words[r.doc_id], own[r.doc_id], 0.0
        for j in range(len(w)):
            def left(a):
                return total[tuple(w[a : j + 1])] - mine[tuple(w[a : j + 1])]
            def context(a):
                return total[tuple(w[a:j])] - mine[tuple(w[a:j])]
            if j > 1 and left(j - 2) > 0:
                score = left(j - 2) / context(j - 2)
            elif j > 0 and left(j - 1) > 0:
                score = 0.4 * left(j - 1) / context(j - 1)
            else:
                score = 0.16 * max(left(j), 0.5) / scale
            expected += math.log10(score)
        assert r.n_words == len(w)
        assert r.log_score == pytest.approx(expected, abs=1e-6 * (1 + len(w)))


def test_language_model_scores_rows_without_ids_alike(spark):
    texts = [prose(40, i, 60) for i in range(12)] + [None]
    with_ids = Counter(tuple(r)[1:] for r in score_documents(table(spark, texts)).collect())
    assert Counter(tuple(r)[1:] for r in score_documents(table(spark, texts, [None] * len(texts))).collect()) == with_ids
    assert score_documents(table(spark, [])).count() == 0


def test_languages_are_told_apart(spark):
    # Invented words with typical letter runs.
    parts = {"aa": ["thing", "which", "other"], "bb": ["eaux", "elle", "quoi"], "cc": ["schl", "zung", "keit"]}
    rows = [(i, " ".join(p[(i * k) % 3] for k in range(1, 30)), lang) for i in range(20) for lang, p in parts.items()]
    known = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = table(spark, ["other thing", "elle eaux", "keit zung", None, "", "12 !", "\U0001f3f4\U000e0067\U000e0062\U000e007f", "a"])
    found = {r.doc_id: r for r in identify_languages(asked, known).collect()}
    assert [found[i].lang_pred for i in range(7)] == ["aa", "bb", "cc", "und", "und", "und", "und"]
    assert found[7].lang_pred in parts and all(0 <= r.score <= 1 for r in found.values())


def test_toxicity_on_held_out_rows(spark):
    # "bad" next to "them" is toxic here; each alone is not.
    texts, marks = [], []
    for i in range(2200):
        kind = i % 4
        texts.append(" ".join([prose(25, i, 200), *(["badword"] if kind in (0, 1) else []), *(["themword"] if kind in (0, 2) else [])]))
        marks.append(int(kind == 0))
    docs = table(spark, texts)
    labels = spark.createDataFrame(list(enumerate(marks)), "doc_id long, toxic int")
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where("doc_id < 2000"))).where("doc_id >= 2000").collect()
    right = sum((r.toxicity >= 0.3) == bool(marks[r.doc_id]) for r in scored)
    assert right >= 0.95 * len(scored)
    odd = score_toxicity(table(spark, odd_texts()), fit_toxicity(docs, labels.limit(0))).collect()
    assert len(odd) == len(odd_texts()) and all(0 <= r.toxicity <= 1 for r in odd)


def test_items_inside_long_documents_are_found(spark):
    items = [prose(n, 100 + n) for n in (5, 12, 33, 60)]
    edited = items[3].split()
    edited[30] = "changed"  # 5 of 56 shingles differ
    texts = [*odd_texts(), prose(20_000, 7) + " " + items[0] + ". " + prose(50, 8), " ".join(edited).upper(), items[2][:100], "too  short", "far too short"]
    benchmark = spark.createDataFrame([*enumerate(items), (9, "Too short!"), (10, None), (11, " ?")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.n_shared, r.n_shingles) for r in find_contained_items(table(spark, texts), benchmark).collect()}
    n = len(odd_texts())
    assert found == {(n, 0): (1, 1), (n + 1, 3): (51, 56), (n + 3, 9): (1, 1)}
    assert find_contained_items(table(spark, []), benchmark).count() == 0


@pytest.mark.parametrize("number", [None, 7])
def test_only_the_texts_with_an_item_go(spark, scratch, number):
    item = prose(40, 60)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = [prose(50, 61), f"{prose(20, 62)} {item}", prose(50, 63), None]
    left = drop_contaminated(spark, table(spark, texts, [number] * 4), scratch).collect()
    assert Counter(r.text for r in left) == Counter([texts[0], texts[2], None])


def n_tokens(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return sum(len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) for r in docs.select("text").collect())


def test_mixing_meets_its_targets(spark):
    totals = {1000: 1, 100: 9}
    alpha = find_alpha(totals, most_repeats=2)
    w = weights(totals, alpha)
    assert w[1000] + 9 * w[100] == pytest.approx(1)
    assert (w[100] / 100) / (w[1000] / 1000) == pytest.approx(2)
    w = weights(totals, find_alpha(totals, entropy=2.0))
    assert -w[1000] * math.log(w[1000]) - 9 * w[100] * math.log(w[100]) == pytest.approx(2.0)

    big, small = table(spark, [prose(50, i) for i in range(900)], source="big"), table(spark, [prose(50, i) for i in range(100)], range(900, 1000), source="small")
    docs = big.unionByName(small).unionByName(table(spark, [None, ""], [None, 2000]))
    times = {(r.source, r.doc_id): r["count"] for r in mix_sources(docs).groupBy("source", "doc_id").count().collect()}
    assert len(times) == 1002 and {n for (s, _), n in times.items() if s == "small"} <= {1, 2}
    assert sum(n for (s, _), n in times.items() if s == "big") == 900
    size = n_tokens(docs)
    half = n_tokens(mix_sources(docs.where("source is not null"), budget=size / 2))
    assert half == pytest.approx(size / 2, rel=0.05)
    assert mix_sources(table(spark, [])).count() == 0


def test_mixing_weighs_tokens_not_bytes(spark):
    # Made-up words: both sources have as many tokens, one of them in far longer words.
    short, long = ["a b c d"] * 200, ["information government development international"] * 200
    docs = table(spark, short, source="short").unionByName(table(spark, long, range(200, 400), source="long"))
    assert n_tokens(docs.where("source = 'short'")) == n_tokens(docs.where("source = 'long'"))
    assert mix_sources(docs).count() == 400
