"""Adjacency lists: parsing, one list per title, and delta upserts.

An adjacency is a DataFrame of ``title, links`` with one row per page.
Link lists are kept whole and in written order: repeated links, self-links,
links to the empty title and links to titles without a line all stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.lines import adjacency_links, adjacency_title, has_tab


def parse_adjacency(lines: DataFrame, line: str = "line", strict: bool = True) -> DataFrame:
    """Add ``title`` and ``links`` parsed from the adjacency text in ``line``.

    With ``strict`` a line without a tab fails the query with an error that
    quotes the line.  Other columns are kept.
    """
    return lines.withColumns(
        {
            "title": adjacency_title(line, strict),
            "links": adjacency_links(line, strict),
        }
    )


def count_lines(lines: DataFrame) -> DataFrame:
    """One row ``n``: the number of input lines, repeated titles included."""
    return lines.agg(F.count(F.lit(1)).alias("n"))


def last_in_order(parsed: DataFrame, order: list[str], keep: list[str]) -> DataFrame:
    """One row per title: the ``keep`` columns of the title's last row in ``order``.

    Lists of repeated titles are never merged.  This is one aggregation with
    a map-side partial step, so a title repeated on many lines does not
    gather its rows in one task.
    """
    key = F.struct(*[F.col(c) for c in order])
    winner = F.max_by(F.struct(*[F.col(c) for c in keep]), key).alias("w")
    return parsed.groupBy("title").agg(winner).select("title", *[F.col(f"w.{c}").alias(c) for c in keep])


def dedupe_pages(parsed: DataFrame) -> DataFrame:
    """``title, line_id, links`` from each title's last line in file order.

    File order is ``(file_name, line_no)``.
    """
    return last_in_order(parsed, ["file_name", "line_no"], ["line_id", "links"])


def out_degree(adjacency: DataFrame) -> DataFrame:
    """``title, out_degree``: link entries per page, 0 for a page without links."""
    return adjacency.select("title", F.size("links").cast("bigint").alias("out_degree"))


def valid_deltas(deltas: DataFrame) -> DataFrame:
    """Delta records that parse as adjacency lines, one per ``delta_id``.

    A record delivered twice is the same row twice, so a per-id dedupe
    keeps exactly one copy.
    """
    return deltas.where(F.col("line").isNotNull() & has_tab("line")).dropDuplicates(["delta_id"])


def quarantine_deltas(deltas: DataFrame) -> DataFrame:
    """Delta records that cannot be parsed: a null line or a line without a tab."""
    bad = deltas.where(F.col("line").isNull() | ~has_tab("line")).dropDuplicates(["delta_id"])
    reason = F.when(F.col("line").isNull(), F.lit("null")).otherwise(F.lit("no_tab"))
    return bad.select("delta_id", "file_name", "line_no", "line", reason.alias("reason"))


def quarantine_removals(removals: DataFrame) -> DataFrame:
    """Removal records without a title, in the form of :func:`quarantine_deltas`."""
    bad = removals.where(F.col("title").isNull()).dropDuplicates(["removal_id"])
    return bad.select(F.col("removal_id").alias("delta_id"), "file_name", "line_no", F.col("title").alias("line"), F.lit("null").alias("reason"))


def sync_pages(crawl_lines: DataFrame, deltas: DataFrame, removals: DataFrame) -> DataFrame:
    """Apply delivered link lists and page removals: ``title, links, change`` of each title that ever had a line.

    All crawl lines come first, then the delivered records by ``(file_name, line_no)``; on equal places
    removals come last, then greater ids.  The last record that names a title decides, so a later line
    brings a removed page back.  ``links`` is null for removed pages.
    """
    delivered = {"later": F.lit(True), "removal": F.lit(False)}
    columns = ["later", "file_name", "line_no", "removal", "id", "title", "links"]
    base = parse_adjacency(crawl_lines.withColumnRenamed("line_id", "id")).withColumns({**delivered, "later": F.lit(False)})
    changed = parse_adjacency(valid_deltas(deltas).withColumnRenamed("delta_id", "id")).withColumns(delivered)
    gone = removals.where(F.col("title").isNotNull()).dropDuplicates(["removal_id"]).withColumnRenamed("removal_id", "id")
    gone = gone.withColumns({**delivered, "removal": F.lit(True), "links": F.lit(None).cast("array<string>")})
    records = base.select(*columns).unionByName(changed.select(*columns)).unionByName(gone.select(*columns))
    last = F.max_by(F.struct("links", "removal", "later"), F.struct(*columns[:5])).alias("last")
    pages = records.groupBy("title").agg(last, F.min("later").alias("new"), F.min("removal").alias("never_a_page"))
    change = F.when(F.col("last.removal"), "removed").when(F.col("new"), "added").when(F.col("last.later"), "updated").otherwise("unchanged")
    return pages.where("not never_a_page").select("title", F.col("last.links").alias("links"), change.alias("change"))


def merge_deltas(crawl_lines: DataFrame, deltas: DataFrame) -> DataFrame:
    """Upsert delta lines into the crawl adjacency.

    All crawl lines come before all delta records; within each, file order
    is ``(file_name, line_no)``.  Arrival time plays no part.  Each title
    keeps the links of its last line.  Returns ``title, links, from_delta,
    line_id`` where ``line_id`` is the winning line's id in its own table.
    """
    base = crawl_lines.select(
        "line_id", "file_name", "line_no", "line", F.lit(False).alias("from_delta")
    )
    delta = valid_deltas(deltas).select(
        F.col("delta_id").alias("line_id"), "file_name", "line_no", "line", F.lit(True).alias("from_delta")
    )
    parsed = parse_adjacency(base.unionByName(delta))
    return last_in_order(
        parsed, ["from_delta", "file_name", "line_no"], ["links", "from_delta", "line_id"]
    )
