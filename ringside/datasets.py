"""Named datasets built from a folder of raw Parquet tables.

Every function here takes a ``SparkSession`` and the folder holding the raw
tables (``web_pages.parquet``, ``event_rows.parquet``, ...) and returns one
DataFrame.  Those that link events, group by fighter, parse pages, iterate, fit a model or
run a stream start jobs and keep tables when called; the others run only when read.
:mod:`ringside.plans.build` writes the layers.

The functions only wire raw tables into the plans in :mod:`ringside.plans`,
so the same plans can run on tables that come from anywhere else.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringside.operators import links as crawl
from ringside.operators.html import latest_fetches, parse_pages
from ringside.plans import analytics as A
from ringside.plans import build as B
from ringside.plans import audits as U
from ringside.plans import catalogue as C
from ringside.plans import harvest as H
from ringside.plans import linked as L
from ringside.plans import exports as X
from ringside.plans import fighters as FI
from ringside.plans import processed as P
from ringside.plans import ragged as RA
from ringside.plans import reviews as R
from ringside.plans import star as ST
from ringside.plans import versions as V
from ringside.session import fresh_dir, keep, shared_dir, stored, tasks_for
from ringside.sources.tables import read_table
from ringside.streaming import catalogue as SC
from ringside.streaming import ingest as S


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# --- processed layer ---------------------------------------------------------


def processed_events_velmora(spark: SparkSession, root: str) -> DataFrame:
    """VEL event list typed: dates, counts, three-part locations."""
    return P.processed_events(_t(spark, root, "event_rows"), "VEL")


def processed_events_brasswing(spark: SparkSession, root: str) -> DataFrame:
    """BRW event list typed; counts keep their commas, so ``4,297`` is NULL."""
    return P.processed_events(_t(spark, root, "event_rows"), "BRW")


def processed_events_tidewater(spark: SparkSession, root: str) -> DataFrame:
    """TDW event list typed: dates, counts, three-part locations."""
    return P.processed_events(_t(spark, root, "event_rows"), "TDW")


def processed_events_orrin(spark: SparkSession, root: str) -> DataFrame:
    """ORM event list typed; it has no attendance column."""
    return P.processed_events(_t(spark, root, "event_rows"), "ORM")


def processed_events_kestrel(spark: SparkSession, root: str) -> DataFrame:
    """KCL ragged event list repaired, labelled, typed and given content ids."""
    return P.processed_events_kestrel(_t(spark, root, "event_rows"))


def processed_listing(spark: SparkSession, root: str) -> DataFrame:
    """Stats listing split into title, fighters and place, with a typed date."""
    return P.processed_listing(_t(spark, root, "listing_rows"))


def processed_payload_results(spark: SparkSession, root: str) -> DataFrame:
    """Stored KCL result tables as typed, section-labelled fight rows."""
    return P.processed_payload_results(_t(spark, root, "result_payloads"))


def processed_results_velmora(spark: SparkSession, root: str) -> DataFrame:
    """VEL fight rows typed; the duplicate event-name column merged."""
    return P.processed_results(_t(spark, root, "fight_rows"), "VEL")


def processed_results_brasswing(spark: SparkSession, root: str) -> DataFrame:
    """BRW fight rows typed; notes dropped."""
    return P.processed_results(_t(spark, root, "fight_rows"), "BRW")


def processed_results_tidewater(spark: SparkSession, root: str) -> DataFrame:
    """TDW fight rows typed; ``weight`` merged into ``weight_class``."""
    return P.processed_results(_t(spark, root, "fight_rows"), "TDW")


# --- linked layer and catalogue ---------------------------------------------


def linked_kestrel(spark: SparkSession, root: str) -> DataFrame:
    """KCL events joined to payload fights on the event id, newest first."""
    return L.linked_kestrel(_t(spark, root, "event_rows"), _t(spark, root, "result_payloads"))


def linked_velmora(spark: SparkSession, root: str) -> DataFrame:
    """VEL events linked to fights by four name rules and a month fallback."""
    return L.linked_velmora(_t(spark, root, "event_rows"), _t(spark, root, "fight_rows"))


def linked_brasswing(spark: SparkSession, root: str) -> DataFrame:
    """BRW events linked to fights by exact name, slash aliases and title."""
    return L.linked_brasswing(_t(spark, root, "event_rows"), _t(spark, root, "fight_rows"))


def linked_tidewater(spark: SparkSession, root: str) -> DataFrame:
    """TDW events linked to fights, ignoring colons."""
    return L.linked_tidewater(_t(spark, root, "event_rows"), _t(spark, root, "fight_rows"))


def _catalogue(spark: SparkSession, root: str) -> DataFrame:
    return C.catalogue(
        _t(spark, root, "event_rows"), _t(spark, root, "fight_rows"), _t(spark, root, "result_payloads")
    )


def _sides(spark: SparkSession, root: str) -> int:
    """About how many named sides the catalogue's fights have."""
    return 2 * (_t(spark, root, "fight_rows").count() + L.payload_fights(_t(spark, root, "result_payloads")))


def _by_fighter(spark: SparkSession, root: str, work: Callable[[DataFrame], DataFrame], name: str) -> DataFrame:
    """``work`` on the catalogue, written once.  There are about as many fighters as fights, so
    the number of tasks that group them follows the number of fights."""
    with tasks_for(spark, _sides(spark, root)):
        return stored(work(_catalogue(spark, root)), name)


def combat_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Every linked promotion table tagged and unioned, newest first."""
    return C.combat_catalogue(
        _t(spark, root, "event_rows"), _t(spark, root, "fight_rows"), _t(spark, root, "result_payloads")
    )


# --- linkage audits ----------------------------------------------------------


def linkage_audit(spark: SparkSession, root: str) -> DataFrame:
    """Matched, event-only and result-only names with the deciding rule."""
    return U.linkage_audit(_t(spark, root, "event_rows"), _t(spark, root, "fight_rows"))


def unmatched_events(spark: SparkSession, root: str) -> DataFrame:
    """Events that no rule or fallback links to a fight."""
    return U.unmatched_events(_t(spark, root, "event_rows"), _t(spark, root, "fight_rows"))


def latest_unmatched_events(spark: SparkSession, root: str) -> DataFrame:
    """The ten most recent unmatched events per promotion."""
    return U.latest_unmatched_events(_t(spark, root, "event_rows"), _t(spark, root, "fight_rows"))


def linkage_rule_stats(spark: SparkSession, root: str) -> DataFrame:
    """Linked name pairs and their fights per promotion and rule."""
    return U.linkage_rule_stats(_t(spark, root, "event_rows"), _t(spark, root, "fight_rows"))


def shared_link_keys(spark: SparkSession, root: str) -> DataFrame:
    """Left-side linkage keys shared by several event names."""
    return U.shared_link_keys(_t(spark, root, "event_rows"))


def orphan_result_names(spark: SparkSession, root: str) -> DataFrame:
    """VEL result names no loose test connects to an event name."""
    return U.orphan_result_names(_t(spark, root, "event_rows"), _t(spark, root, "fight_rows"))


def event_alias_components(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of event and result names connected by linkage."""
    return U.event_alias_components(_t(spark, root, "event_rows"), _t(spark, root, "fight_rows"))


# --- raw layer: harvests from stored pages ----------------------------------


def _web_pages(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "web_pages")


def latest_page_fetches(spark: SparkSession, root: str) -> DataFrame:
    """The latest fetch of every stored url, failed fetches included."""
    latest = latest_fetches(_web_pages(spark, root))
    return latest.select("url", "page_id", "fetched_at", "http_status")


def _event_list_items(spark: SparkSession, root: str, codes: tuple[str, ...]) -> DataFrame:
    cond = F.lit(False)
    for code in codes:
        cond = cond | F.col("url").rlike(H.event_list_url(code))
    return H.parsed(_web_pages(spark, root), cond)


def raw_event_lists(spark: SparkSession, root: str) -> DataFrame:
    """Events table of the VEL, BRW, TDW and ORM event-list pages, spans expanded."""
    return H.raw_event_lists(_event_list_items(spark, root, H.EVENT_LIST_CODES))


def raw_events_kestrel(spark: SparkSession, root: str) -> DataFrame:
    """KCL past and scheduled event tables, spans not expanded."""
    return H.raw_events_kestrel(_event_list_items(spark, root, ("KCL",)))


def extract_keyed_rows(spark: SparkSession, root: str) -> DataFrame:
    """BRW event-list rows with the leading row-header cell as EventID."""
    return H.extract_keyed_rows(_event_list_items(spark, root, ("BRW",)))


def raw_stats_listing(spark: SparkSession, root: str) -> DataFrame:
    """Anchored rows of the stats-site event listing."""
    items = H.parsed(_web_pages(spark, root), F.col("url").startswith(H.STATS_LISTING_PREFIX))
    return H.raw_stats_listing(items)


def raw_results_velmora(spark: SparkSession, root: str) -> DataFrame:
    """VEL fight rows harvested from the index and results pages."""
    return H.harvest_results(_web_pages(spark, root), "VEL")[0]


def raw_results_brasswing(spark: SparkSession, root: str) -> DataFrame:
    """BRW fight rows harvested from the index and results pages."""
    return H.harvest_results(_web_pages(spark, root), "BRW")[0]


def raw_results_tidewater(spark: SparkSession, root: str) -> DataFrame:
    """TDW fight rows harvested from the index and results pages."""
    return H.harvest_results(_web_pages(spark, root), "TDW")[0]


def links_for_failed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Index links whose results pages gave no fight rows."""
    frames = []
    harvests, items = H.harvest_results_of(_web_pages(spark, root))
    for code, (_, links) in harvests.items():
        pages = items.join(links.select(F.col("link").alias("url")).distinct(), "url", "left_semi")
        ok = H.pages_with_result_tables(pages, H.RESULT_HEADINGS[code]).select(F.col("url").alias("link"))
        frames.append(links.join(ok, "link", "left_anti").select("promotion", "link", "name"))
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def raw_results_by_title(spark: SparkSession, root: str) -> DataFrame:
    """Each numbered KCL event's result table, found by page title."""
    events = _t(spark, root, "event_rows")
    pages = H.title_candidate_pages(_web_pages(spark, root), events)
    return H.raw_results_by_title(events, keep(parse_pages(pages)))


# --- analytics -----------------------------------------------------------------


def describe_event_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation and range of typed attendance per promotion."""
    return A.describe_event_attendance(_t(spark, root, "event_rows"))


def approx_attendance_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of attendance per promotion."""
    return A.approx_attendance_quantiles(_t(spark, root, "event_rows"))


def busiest_venues_top10(spark: SparkSession, root: str) -> DataFrame:
    """The ten venues with the most distinct events."""
    return A.busiest_venues(_t(spark, root, "event_rows"), 10)


def venue_location_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Venues placed in more than one location."""
    return A.venue_location_conflicts(_t(spark, root, "event_rows"))


def listing_event_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Stats listing against the KCL event list: one-sided names, date mismatches."""
    return A.listing_event_reconciliation(_t(spark, root, "listing_rows"), _t(spark, root, "event_rows"))


def location_shape_audit(spark: SparkSession, root: str) -> DataFrame:
    """Raw locations that do not split into three comma parts."""
    return A.location_shape_audit(_t(spark, root, "event_rows"))


def fight_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Non-NULL and NULL counts of every raw fight column."""
    return A.null_profile(_t(spark, root, "fight_rows"))


def result_link_counts(spark: SparkSession, root: str) -> DataFrame:
    """Fight rows per promotion and event link, most first."""
    return A.result_link_counts(_t(spark, root, "fight_rows"))


def result_table_widths(spark: SparkSession, root: str) -> DataFrame:
    """Header and row widths of the stored result tables."""
    return A.result_table_widths(_t(spark, root, "result_payloads"))


def fighter_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Fighter names spelled several ways up to white space and case."""
    return A.fighter_name_variants(_t(spark, root, "fight_rows"))


def year_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First and last year per market and month."""
    return A.year_bounds(_t(spark, root, "market_sizes"))


def densify_market_years(spark: SparkSession, root: str) -> DataFrame:
    """Market series with missing years filled as 0."""
    return A.densify_market_years(_t(spark, root, "market_sizes"))


def market_year_change(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year size difference on the densified series."""
    return A.market_year_change(_t(spark, root, "market_sizes"))


def fighter_records(spark: SparkSession, root: str) -> DataFrame:
    """Win, loss, draw and no-contest record per fighter."""
    return _by_fighter(spark, root, A.fighter_records, "fighter-records")


def fighter_career_span(spark: SparkSession, root: str) -> DataFrame:
    """First and last fight date and distinct events per fighter."""
    return _by_fighter(spark, root, A.fighter_career_span, "career-spans")


def rematches(spark: SparkSession, root: str) -> DataFrame:
    """Fighter pairs who met more than once."""
    return _by_fighter(spark, root, A.rematches, "rematches")


def opponent_graph_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected groups of fighters who fought each other."""
    return A.opponent_graph_components(_catalogue(spark, root))


def approx_distinct_fighters(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct fighters per organization and year."""
    return A.approx_distinct_fighters(_catalogue(spark, root))


def promotion_year_summary(spark: SparkSession, root: str) -> DataFrame:
    """Events, fights and attendance per organization and year."""
    return A.promotion_year_summary(_catalogue(spark, root))


def attendance_change_by_promotion(spark: SparkSession, root: str) -> DataFrame:
    """Yearly attendance per organization with gaps filled and differences."""
    return A.attendance_change_by_promotion(_catalogue(spark, root))


def finish_method_shares(spark: SparkSession, root: str) -> DataFrame:
    """Share of fights by finish family per organization."""
    return A.finish_method_shares(_catalogue(spark, root))


def fight_duration_by_weight_class(spark: SparkSession, root: str) -> DataFrame:
    """Average stopping round and time per organization and weight class."""
    return A.fight_duration_by_weight_class(_catalogue(spark, root))


def card_section_counts(spark: SparkSession, root: str) -> DataFrame:
    """Fights and events per card section and organization."""
    return A.card_section_counts(_catalogue(spark, root))


def tale_of_the_tape(spark: SparkSession, root: str) -> DataFrame:
    """Each bout with what both fighters had done before that day."""
    return FI.tale_of_the_tape(_catalogue(spark, root))


def winning_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Each fighter's longest and current winning streak."""
    return _by_fighter(spark, root, FI.winning_streaks, "streaks")


def fighter_strength(spark: SparkSession, root: str) -> DataFrame:
    """Fighters rated by whom they beat."""
    return FI.fighter_strength(_catalogue(spark, root))


def likely_same_fighters(spark: SparkSession, root: str) -> DataFrame:
    """Nearly equal fighter names that may be one person, for review."""
    return _by_fighter(spark, root, FI.likely_same_fighters, "likely-same")


# --- reviews and publication ----------------------------------------------------


def incomplete_events(spark: SparkSession, root: str) -> DataFrame:
    """Processed events that lack any fact, naming what is missing."""
    return R.incomplete_events(_t(spark, root, "event_rows"))


def impossible_facts(spark: SparkSession, root: str) -> DataFrame:
    """Facts of the catalogue that can't be true together."""
    promotions = _t(spark, root, "promotions")
    return _by_fighter(spark, root, lambda catalogue: R.impossible_facts(catalogue, promotions), "impossible-facts")


def realign_short_rows(spark: SparkSession, root: str) -> DataFrame:
    """Short KCL event-list rows with their cells back in place, and damaged copies of
    complete rows that measure how often that succeeds."""
    return RA.realign_short_rows(_t(spark, root, "event_rows"))


#: The refresh whose changes are shown: rows scraped from this time on are new.
REFRESHED_AT = "2026-07-01 00:00:00"


def catalogue_changes(spark: SparkSession, root: str) -> DataFrame:
    """Events that the last refresh added to, changed in or removed from the catalogue."""
    tables = {name: _t(spark, root, name) for name in ("event_rows", "fight_rows", "result_payloads")}
    earlier = F.lit(REFRESHED_AT).cast("timestamp_ntz")
    before = [t.filter(F.col("fetched_at" if "fetched_at" in t.columns else "scraped_at") < earlier) for t in tables.values()]
    return R.catalogue_changes(C.catalogue(*before), C.catalogue(*tables.values()))


def publish_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue published as events, fighters and bouts in a new folder; the bouts."""
    folder = fresh_dir(spark, "star_schema")
    with tasks_for(spark, _sides(spark, root)):
        ST.publish(ST.star_tables(_catalogue(spark, root)), folder)
    return ST.published(spark, folder, "bouts")


# --- exports -------------------------------------------------------------------


def csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Raw event rows written as header CSV to a new folder and read back."""
    return X.csv_round_trip(_t(spark, root, "event_rows"), fresh_dir(spark, "csv_round_trip"))


def json_records_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Listing records written as JSON to a new folder and read back."""
    return X.json_records_round_trip(_t(spark, root, "listing_rows"), fresh_dir(spark, "json_round_trip"))


# --- streams ---------------------------------------------------------------------


def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = fresh_dir(spark, name)
    return f"{base}/target", f"{base}/checkpoint"


def stream_fight_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Raw fight rows ingested as a stream into one typed, deduplicated table."""
    return S.stream_fight_ingest(spark, root, *_stream_dirs(spark, "stream_fight_ingest"))


def stream_event_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current event table kept from re-scraped event-list rows."""
    return S.stream_event_upsert(spark, root, *_stream_dirs(spark, "stream_event_upsert"))


def stream_daily_scrape_counts(spark: SparkSession, root: str) -> DataFrame:
    """Fight rows scraped per promotion and day, late rows counted."""
    return S.stream_daily_scrape_counts(spark, root, *_stream_dirs(spark, "stream_daily_scrape_counts"))


def stream_page_harvest(spark: SparkSession, root: str) -> DataFrame:
    """Fight rows harvested from pages as they are fetched."""
    return S.stream_page_harvest(spark, root, *_stream_dirs(spark, "stream_page_harvest"))


def stream_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue kept current while its three inputs arrive as streams."""
    return SC.stream_catalogue(spark, root, fresh_dir(spark, "stream_catalogue"))


# --- everything ------------------------------------------------------------------


def build_all_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Every layer written under the shared folder, in a folder for each input
    (replaced on each run); returns the catalogue read back, newest first."""
    return B.build_all(spark, root, f"{shared_dir(spark)}/catalogue_build-{zlib.crc32(root.encode()):08x}")


def extract_with_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Result tables of the VEL, BRW and TDW results pages by headline layout,
    falling back to the h2 / "Results" h3 layout for pages the first misses."""
    web_pages = _web_pages(spark, root)
    index_pages = F.lit(False)
    for code in ("VEL", "BRW", "TDW"):
        index_pages = index_pages | F.col("url").rlike(H.index_url(code))
    index_items = H.parsed(web_pages, index_pages)
    links = None
    for code in ("VEL", "BRW", "TDW"):
        found = H.index_links(index_items, code).select(F.col("link").alias("url"))
        links = found if links is None else links.unionByName(found)
    pages = H.readable_pages(web_pages).join(links.distinct(), "url", "left_semi")
    return H.extract_with_fallback(keep(parse_pages(pages)))


def crawl_frontier(spark: SparkSession, root: str) -> DataFrame:
    """Pages that stored pages link to but that were never fetched successfully."""
    return crawl.crawl_frontier(_web_pages(spark, root))


def archived_results(spark: SparkSession, root: str) -> DataFrame:
    """Fight rows of the archived results pages, whichever of two layouts they have."""
    return H.archived_results(H.parsed(_t(spark, root, "archive_pages")))


def result_page_changes(spark: SparkSession, root: str) -> DataFrame:
    """Bouts added, corrected or removed between successive fetches of results pages."""
    return V.result_page_changes(_web_pages(spark, root), _t(spark, root, "archive_pages"))


def learned_name_matcher(spark: SparkSession, root: str) -> DataFrame:
    """Candidate event/result name pairs the fixed rules miss, scored by a
    model trained on the pairs the rules link."""
    from ringside.plans import matcher as M

    return M.learned_name_matcher(_t(spark, root, "event_rows"), _t(spark, root, "fight_rows")).scores


def harvest_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every page or event the harvests could not use, with the job and the
    reason: event-list pages without their events table, linked results pages
    that are missing or give no fights, and numbered KCL events whose results
    page no title finds.  The review and retry list for the next fetch."""
    web_pages = _web_pages(spark, root)
    frames = [
        H.pages_lacking_table(_event_list_items(spark, root, H.EVENT_LIST_CODES)).select(
            F.lit("raw_event_lists").alias("job"),
            F.regexp_extract("url", r"/List_of_([A-Z]+)_events/", 1).alias("promotion"),
            "url",
            "reason",
        )
    ]
    harvests, items = H.harvest_results_of(web_pages)
    for code, name in (("VEL", "velmora"), ("BRW", "brasswing"), ("TDW", "tidewater")):
        rows, links = harvests[code]
        pages = items.join(links.select(F.col("link").alias("url")).distinct(), "url", "left_semi")
        frames.append(
            H.results_quarantine(pages, links, rows).select(
                F.lit(f"raw_results_{name}").alias("job"), "promotion", F.col("link").alias("url"), "reason"
            )
        )
    events = _t(spark, root, "event_rows")
    by_title = H.raw_results_by_title(events, keep(parse_pages(H.title_candidate_pages(web_pages, events))))
    frames.append(
        by_title.filter(F.col("status") == "failed").select(
            F.lit("raw_results_by_title").alias("job"),
            F.lit("KCL").alias("promotion"),
            "url",
            F.concat(F.lit("no results page for "), F.col("event")).alias("reason"),
        )
    )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
