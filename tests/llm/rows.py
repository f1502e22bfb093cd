"""Small document tables for the tests; all texts are made up for them."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, block string"


def table(spark, texts, ids=None, lang=None, source=None):
    """Documents with two extra columns whose names also occur inside the operators."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, lang, source, None, 0.5, "x") for i, t in zip(ids, texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(words, seed, vocabulary=3000):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(vocabulary)}" for _ in range(words))


def odd_texts():
    """Null, empty, blank, tiny, repeated, non-ASCII, control bytes and one very long text."""
    base = prose(120, 1)
    return [
        None, "", " \t\n", "a", "a b", base, base, base + " more", "lead " + base, base.upper(),
        "é ç ß \x00 \x1c end.", prose(60_000, 2), prose(30, 3) + " " + base, "x" * 1500, "x" * 1500,
    ]
