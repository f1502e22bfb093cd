"""From raw HTML pages to the adjacency that the ranking reads."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.html import clean_address, page_links


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        urls = [clean_address(url) for url in batch["url"].to_pylist()]
        links = [[] if url is None else page_links(url, html) for url, html in zip(urls, batch["html"].to_pylist())]
        columns = [pa.array(urls, pa.string()), batch["page_id"], pa.array(links, pa.list_(pa.string()))]
        yield pa.RecordBatch.from_arrays(columns, ["url", "page_id", "links"])


def html_adjacency(pages: DataFrame) -> DataFrame:
    """``url, page_id, links`` of each address in ``pages`` (``page_id, url, html``).

    Rows without an http or https address are left out.  Of several rows with one address, that
    with the greatest ``page_id`` gives the links.  Pages are parsed where they are read, so only
    addresses are shuffled, never HTML.
    """
    parsed = pages.select("page_id", "url", "html").mapInArrow(_parse, "url string, page_id long, links array<string>")
    latest = parsed.where("url IS NOT NULL").groupBy("url").agg(F.max(F.struct("page_id", "links")).alias("page"))
    return latest.select("url", "page.page_id", "page.links")
