"""How the published bouts of results pages changed from one fetch to the next."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringside.operators.differences import row_changes
from ringside.operators.html import parse_pages
from ringside.plans import harvest as H
from ringside.session import keep

BOUT_COLUMNS = [*H.RESULT_COLUMNS, "fight_card"]
PROMOTIONS = ("VEL", "BRW", "TDW")


def page_versions(pages: DataFrame) -> DataFrame:
    """Every readable fetch with the one after it: a url's versions in order of time."""
    good = pages.filter((F.col("http_status") == 200) & F.col("html").isNotNull())
    in_time = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    fetch = F.struct("page_id", "fetched_at")
    return good.select("url", fetch.alias("this"), F.lead(fetch).over(in_time).alias("next"), F.lag(fetch).over(in_time).alias("last"))


def _parsed_fetches(pages: DataFrame, versions: DataFrame) -> DataFrame:
    """Records of each fetch that has another to be compared with; ``url`` is its id."""
    compared = versions.filter("next is not null or last is not null").select(F.col("this.page_id").alias("page_id"))
    return keep(parse_pages(pages.join(compared, "page_id", "left_semi").select(F.col("page_id").cast("string").alias("url"), "html")))


def changes_between(versions: DataFrame, bouts: DataFrame) -> DataFrame:
    """Bouts whose number of copies differs between successive ``versions``.

    ``bouts`` has a fetch's id as ``source_url``.  Each is the older side of the pair with
    the next fetch and the newer side of the pair with the last one.
    """
    rows = bouts.select(F.col("source_url").cast("long").alias("id"), *BOUT_COLUMNS)
    rows = rows.join(versions.withColumn("id", F.col("this.page_id")), "id")

    def side(old: str, new: str) -> DataFrame:
        pair = rows.filter(F.col(old).isNotNull() & F.col(new).isNotNull())
        return pair.select("source", "url", F.col(old).alias("old"), F.col(new).alias("new"), *BOUT_COLUMNS)

    return row_changes(side("this", "next"), side("last", "this")).filter("copies_before != copies_after").select(
        "source", "url",
        F.col("old.page_id").alias("old_page_id"), F.col("new.page_id").alias("new_page_id"),
        F.col("old.fetched_at").alias("old_fetched_at"), F.col("new.fetched_at").alias("new_fetched_at"),
        *BOUT_COLUMNS, "copies_before", "copies_after",
    )


def result_page_changes(web_pages: DataFrame, archive_pages: DataFrame) -> DataFrame:
    """Bouts added, corrected or removed between successive fetches of results pages:
    those that the promotions' index pages link to, and the archive's."""
    index_pages = reduce(lambda a, b: a | b, [F.col("url").rlike(H.index_url(code)) for code in PROMOTIONS])
    index = H.parsed(web_pages, index_pages)
    links = {code: H.index_links(index, code).select(F.col("link").alias("url")).distinct() for code in PROMOTIONS}
    linked = web_pages.join(reduce(DataFrame.unionByName, links.values()).distinct(), "url", "left_semi")
    versions = page_versions(linked)
    items = _parsed_fetches(linked, versions)
    found = []
    for code in PROMOTIONS:
        own = versions.join(links[code], "url", "left_semi").withColumn("source", F.lit(code))
        fetches = items.join(own.select(F.col("this.page_id").cast("string").alias("url")), "url", "left_semi")
        found.append(changes_between(own, H.bouts_in_tables(fetches, H.event_tables(fetches, H.RESULT_HEADINGS[code]))))
    versions = page_versions(archive_pages)
    archived = H.archived_results(_parsed_fetches(archive_pages, versions))
    found.append(changes_between(versions.withColumn("source", F.lit("archive")), archived))
    return reduce(DataFrame.unionByName, found)
