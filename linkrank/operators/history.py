"""Which links each page held from which fetch to which."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.report import with_positions

# Fetches of one page are first put together in blocks of so many.
BLOCK = 256


def numbered_fetches(site_pages: DataFrame) -> DataFrame:
    """Each fetch with its ``place`` and the next fetch of its title (``end_page_id, ended_at``).

    Places number all fetches by title and ``page_id``, so fetches of one title that follow each
    other have places that do, and no title's fetches need to meet in one task.
    """
    fetches = with_positions(site_pages.select("title", "page_id", "fetched_at"), [F.col("title"), F.col("page_id")], "place")
    following = fetches.select("title", F.col("place") - 1, F.col("page_id"), F.col("fetched_at")).toDF("title", "place", "end_page_id", "ended_at")
    return fetches.join(following, ["title", "place"], "left")


def _place(visits: Column, index: Column) -> Column:
    return F.get(visits, index)["place"]


def link_history(site_pages: DataFrame, site_links: DataFrame) -> DataFrame:
    """One row per stretch of fetches of ``title`` that all hold a link to ``dst_title``.

    ``first_page_id, added_at`` name the fetch that begins it, ``end_page_id, ended_at`` the first
    later one without the link (null while the latest fetch holds it).  Stretches are found within
    blocks of fetches, then joined where one block goes on in the next, so that a link held by
    very many fetches of one page is a few rows by the time they meet.
    """
    links = site_links.select(F.col("src_page_id").alias("page_id"), "dst_title")
    held = links.join(numbered_fetches(site_pages), "page_id")
    visit = F.struct("place", "page_id", "fetched_at", "end_page_id", "ended_at")
    blocks = held.groupBy("title", "dst_title", F.floor(F.col("place") / BLOCK).alias("block")).agg(F.array_sort(F.collect_set(visit)).alias("visits"))
    visits = F.col("visits")
    first = F.filter(visits, lambda v, i: ~_place(visits, i - 1).eqNullSafe(v["place"] - 1))
    last = F.filter(visits, lambda v, i: ~_place(visits, i + 1).eqNullSafe(v["place"] + 1))
    pieces = blocks.select("title", "dst_title", first.alias("first"), last.alias("last"))
    pieces = pieces.select("title", "dst_title", F.explode(F.arrays_zip("first", "last")).alias("piece")).select("title", "dst_title", "piece.*")

    in_order = Window.partitionBy("title", "dst_title").orderBy("first.place")
    goes_on = F.lag("last.place").over(in_order).eqNullSafe(F.col("first.place") - 1)
    stretches = pieces.withColumn("begins", (~goes_on).cast("long")).withColumn("stretch", F.sum("begins").over(in_order))
    whole = stretches.groupBy("title", "dst_title", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return whole.select(
        "title",
        "dst_title",
        F.col("first.page_id").alias("first_page_id"),
        F.col("last.end_page_id").alias("end_page_id"),
        F.col("first.fetched_at").alias("added_at"),
        F.col("last.ended_at").alias("ended_at"),
    )
