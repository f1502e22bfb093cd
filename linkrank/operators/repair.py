"""Links that miss their page by case, outer white space or Unicode form only."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from linkrank.session import materialise

# Characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


@F.pandas_udf(StringType())
def plain_title(titles: pd.Series) -> pd.Series:
    """What alike titles have in common: composed Unicode, no outer white space, lower case."""
    return titles.map(lambda t: unicodedata.normalize("NFC", t).strip(WHITE_SPACE).lower())


def link_corrections(adjacency: DataFrame) -> DataFrame:
    """``target, page, entries``: wrong link targets, the pages they mean and the entries that hold them.

    Of several alike pages, the one that most entries name exactly is meant, then the first in binary
    order.  Blank targets are never wrong.  Each distinct title is normalised once.
    """
    targets = materialise(adjacency.select(F.explode("links").alias("target")).groupBy("target").agg(F.count(F.lit(1)).alias("entries")))
    titles = adjacency.select("title")
    linked = titles.join(targets, F.col("title") == F.col("target"), "left").select("title", F.coalesce("entries", F.lit(0)).alias("entries"))
    meant = linked.groupBy(plain_title("title").alias("plain")).agg(F.min(F.struct(-F.col("entries"), "title")).getField("title").alias("page"))
    wrong = targets.join(titles, F.col("target") == F.col("title"), "left_anti").withColumn("plain", plain_title("target"))
    return wrong.where("plain != ''").join(meant, "plain").select("target", "page", "entries")


def repair_links(adjacency: DataFrame, corrections: DataFrame) -> DataFrame:
    """``title, links, repaired``: the lists with all corrections applied; order and repeats stay."""
    wrong = adjacency.select("title", F.explode(F.array_distinct("links")).alias("target")).join(corrections.select("target", "page"), "target")
    fixes = wrong.groupBy("title").agg(F.map_from_entries(F.collect_list(F.struct("target", "page"))).alias("fixes"))
    links = F.when(F.col("fixes").isNull(), F.col("links")).otherwise(F.transform("links", lambda t: F.coalesce(F.try_element_at("fixes", t), t)))
    repaired = F.size(F.filter("links", lambda t: F.coalesce(F.map_contains_key("fixes", t), F.lit(False)))).cast("long")
    return adjacency.join(fixes, "title", "left").select("title", links.alias("links"), repaired.alias("repaired"))
