"""Groups words that differ by one letter under their most frequent spelling.

Words are cut into bigrams.  The rarest bigrams of a word are its prefix, and two of them
that don't overlap are its pivots.  One inserted, deleted or replaced letter spoils at
most one of two pivots, and the other one still stands in the prefix of the word that
has the later prefix end.  So looking up every word's pivots among all prefixes finds
every pair of words that are one letter apart.  The shared bigram has moved by one place
at most.  The letter that differs lies in one quarter of the words, and what stands before
and behind that quarter is the same too, so it belongs to what is looked up.  This keeps
the lists of words short that share a key; each pair found is verified by its edit distance.
"""

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from linkrank.llm.joins import broadcast_if_small
from linkrank.session import materialise

#: Letters of the Latin alphabet with and without accents.
LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LENGTH, LEAST_COUNT = 5, 3
#: A word takes the spelling of a near word that is at least this many times as frequent.
DOMINANCE = 2


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, word``: every run of letters of every text, with A-Z lower-cased; a null text has none."""
    lowered = F.translate(F.col("text").cast("string"), UPPER, LOWER)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lowered, F.lit(LETTERS), F.lit(0))).alias("word"))


def cheapest_apart(places: list[int], costs: list[int], pick: int = 2) -> list[int]:
    """The ``pick`` bigrams of least total cost that don't overlap, as indexes.

    ``best[k]`` holds, for growing places, the cheapest choice of ``k`` bigrams up to there.
    """
    order = sorted(range(len(places)), key=lambda i: places[i])
    best = [[(0, [])] * (len(order) + 1)] + [[(math.inf, [])] for _ in range(pick)]
    for j, i in enumerate(order):
        before = sum(places[o] + 2 <= places[i] for o in order[:j])
        for k in range(1, pick + 1):
            cost, chosen = best[k - 1][before]
            best[k].append(min(best[k][j], (cost + costs[i], [*chosen, i])))
    return best[pick][-1][1]


@F.pandas_udf(ArrayType(IntegerType()))
def _pivots(places: pd.Series, costs: pd.Series) -> pd.Series:
    return pd.Series([cheapest_apart(list(p), list(c)) for p, c in zip(places, costs)])


def _lookup_keys(word: Column, place: Column) -> Column:
    """Hashes of the bigram at ``place`` (from 1) with all of the word but one of its quarters.

    Quarters are cut as for the shorter one of two words, which may be this one or one a letter shorter.
    """
    bigram, size = F.substr(word, place, F.lit(2)), F.length(word)
    keys = []
    for shorter in (size, size - 1):
        cuts = [F.floor(shorter * part / 4).cast("int") for part in range(5)]
        for part, (start, end) in enumerate(zip(cuts, cuts[1:])):
            before, behind = F.substr(word, F.lit(1), start), F.substr(word, size - shorter + end + 1)
            keys.append(F.xxhash64(F.lit(part), shorter, before, behind, bigram))
    return F.array(*keys)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: all pairs, in both directions, of words that are one letter apart.

    ``vocabulary`` holds distinct words of at least four letters with their counts ``n``.
    """
    places = F.sequence(F.lit(1), F.length("word") - 1)
    bigrams = vocabulary.select("word", "n", F.explode(places).alias("place")).withColumn("bigram", F.substr("word", "place", F.lit(2)))
    costs = broadcast_if_small(bigrams.groupBy("bigram").agg(F.count("*").alias("cost")))
    ranked = bigrams.join(costs, "bigram").groupBy("word", "n").agg(F.array_sort(F.collect_list(F.struct("cost", "bigram", "place"))).alias("g"))
    third = F.element_at("g", 3)
    # All places of the third bigram belong to the prefix, since a word may hold it twice.
    prefix = F.filter("g", lambda x: F.struct(x["cost"], x["bigram"]) <= F.struct(third["cost"], third["bigram"]))
    rarest = F.slice("g", 1, 3)
    indexed = materialise(
        ranked.withColumn("pivot", _pivots(rarest["place"], rarest["cost"])).select(
            "word", "n", prefix["place"].alias("prefix"), F.transform("pivot", lambda i: F.get("g", i)["place"]).alias("pivots")
        )
    )

    def keys(column: str) -> DataFrame:
        placed = indexed.select("word", "n", F.explode(column).alias("place"))
        return placed.select("word", "n", "place", F.explode(_lookup_keys(F.col("word"), F.col("place"))).alias("key"))

    a, b = keys("pivots").alias("a"), keys("prefix").alias("b")
    close = F.abs(F.col("a.place") - F.col("b.place")) <= 1
    one_apart = F.levenshtein("a.word", "b.word", 1) == 1
    found = a.join(b, (F.col("a.key") == F.col("b.key")) & close & one_apart)
    ways = [F.struct(F.col(f"{x}.word").alias("word"), F.col(f"{x}.n").alias("n"), F.col(f"{y}.word").alias("near"), F.col(f"{y}.n").alias("near_n")) for x, y in ("ab", "ba")]
    return found.select(F.explode(F.array(*ways)).alias("pair")).select("pair.*").distinct()


def group_spellings(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of each word in the column ``word`` of ``words``.

    Words shorter than ``least_length`` letters (at least 4) or rarer than ``least_count`` are left out,
    and so are nulls.  ``form`` is the most frequent near word (of equal ones, the first in order) if it
    is at least twice as frequent as the word itself, else null, and ``form_n`` its count; ``root`` is
    where following the forms ends.  Other columns are ignored; an empty table gives no rows.
    """
    counted = words.where(F.length("word") >= max(4, least_length)).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = materialise(counted.where(F.col("n") >= least_count))
    best = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    dominant = -F.col("best.col1") >= DOMINANCE * F.col("n")
    formed = materialise(
        vocabulary.join(best, "word", "left").select(
            "word", F.when(dominant, F.col("best.near")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(dominant, -F.col("best.col1")).alias("form_n"),
        )
    )
    # Counts at least double from form to form, and each round doubles the steps taken.
    most = formed.agg(F.max("n")).first()[0] or 1
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(math.log2(most) + 1))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialise(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
