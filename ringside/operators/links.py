"""Links of stored pages: one row for each ``<a href>`` of a page, as a full url."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Executors get the parser inside the task and need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Links(HTMLParser):
    """Collects the targets of anchors; scripts, styles and comments have none."""

    def __init__(self, url: str):
        super().__init__()
        self.url, self.found = url, {}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        href = dict(reversed(attrs)).get("href") if tag == "a" else None
        if href is not None:
            try:
                link = urljoin(self.url, href.strip())
            except ValueError:
                return
            if link.lower().startswith(("http://", "https://")):
                self.found[link] = None


def page_links(pages: DataFrame) -> DataFrame:
    """``pages(page_id, url, html)`` -> ``page_id, link``, each link of a page once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page_id, url, html in zip(*(batch[name].to_pylist() for name in ("page_id", "url", "html"))):
                parser = _Links(url)
                parser.feed(html or "")
                parser.close()
                links = list(parser.found)
                yield pa.RecordBatch.from_arrays([pa.array([page_id] * len(links), pa.int64()), pa.array(links, pa.string())], ["page_id", "link"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, link string")


def comparable_url(url: Column | str) -> Column:
    """The url without its fragment and with percent-encoding decoded as UTF-8; percent
    signs that encode nothing stay."""
    plain = F.substring_index(url, "#", 1)
    return F.url_decode(F.regexp_replace(F.replace(plain, F.lit("+"), F.lit("%2B")), "%(?![0-9A-Fa-f]{2})", "%25"))


def crawl_frontier(web_pages: DataFrame) -> DataFrame:
    """Urls that stored pages link to but that were never fetched successfully, with the
    number of pages that link to them and the status of their latest fetch.

    Only the latest good fetch of each url is parsed.  It is chosen on narrow columns,
    before any html is read.
    """
    fetches = web_pages.select(comparable_url("url").alias("url"), "page_id", "fetched_at", "http_status", F.col("html").isNotNull().alias("has_html"))
    good = F.coalesce((F.col("http_status") == 200) & F.col("has_html"), F.lit(False))
    at = F.struct("fetched_at", "page_id")
    urls = fetches.groupBy("url").agg(F.max(F.when(good, at))["page_id"].alias("page_id"), F.max_by("http_status", at).alias("http_status"))
    read = urls.filter("page_id is not null").select("page_id", F.col("url").alias("from"))
    links = page_links(web_pages.join(read, "page_id", "left_semi"))
    return (
        links.join(read, "page_id")
        .select(comparable_url("link").alias("url"), "from")
        .distinct()
        .groupBy("url")
        .agg(F.count("*").alias("linking_pages"))
        .join(urls.withColumnRenamed("page_id", "good"), "url", "left")
        .filter("good is null")
        .select("url", "linking_pages", "http_status")
    )
