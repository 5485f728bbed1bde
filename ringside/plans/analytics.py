"""Analytics over the catalogue, the processed tables and the raw rows.

Every function is a grouped aggregation (Spark combines partial aggregates on
each task before the shuffle, so a hot key such as a weekly series with a
tenth of all fights costs one partial row per task, not a skewed shuffle) or
a window over a small, already aggregated table.  Fighter-level work first
turns each fight row into its two named sides with ``explode``, which stays
inside one stage.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringside.functions import fighter_name, name_key
from ringside.operators.graph import connected_components
from ringside.operators.periods import densify_periods, period_delta
from ringside.plans import processed as P
from ringside.session import shared_dir


def _union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _distinct_count(*cols: str | Column) -> Column:
    """Distinct count where NULL is a value of its own (a struct is never NULL)."""
    return F.count_distinct(F.struct(*cols))


# --- processed event lists -----------------------------------------------------

ATTENDANCE_SOURCES = ("KCL", "VEL", "BRW", "TDW")
VENUE_SOURCES = ("KCL", "VEL", "BRW", "TDW", "ORM")


def processed_events_of(event_rows: DataFrame, code: str) -> DataFrame:
    if code == "KCL":
        return P.processed_events_kestrel(event_rows).drop("event_id")
    return P.processed_events(event_rows, code)


def tagged_events(event_rows: DataFrame, codes: Iterable[str], cols: Iterable[str]) -> DataFrame:
    """Chosen columns of several promotions' processed events, tagged by code."""
    cols = list(cols)
    return _union_all(
        processed_events_of(event_rows, c).select(F.lit(c).alias("promotion"), *cols) for c in codes
    )


def describe_event_attendance(event_rows: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of typed
    attendance per promotion (repeated rows counted)."""
    att = tagged_events(event_rows, ATTENDANCE_SOURCES, ["attendance"])
    return att.groupBy("promotion").agg(
        F.count("attendance").alias("n"),
        F.avg("attendance").alias("mean"),
        F.stddev_samp("attendance").alias("stddev"),
        F.min("attendance").alias("min"),
        F.max("attendance").alias("max"),
    )


def approx_attendance_quantiles(event_rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of attendance per promotion.

    ``percentile_approx`` keeps a bounded quantile summary per group and task
    (rank error at most ``1/accuracy`` of the count) and returns one of the
    values seen.
    """
    att = tagged_events(event_rows, ATTENDANCE_SOURCES, ["attendance"]).filter(F.col("attendance").isNotNull())
    q = F.percentile_approx("attendance", [0.5, 0.9], accuracy)
    return att.groupBy("promotion").agg(q.alias("q")).select(
        "promotion", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")
    )


def busiest_venues(event_rows: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` venues with the most distinct (event, date) pairs.

    The distinct pairs are counted per venue first; only the per-venue counts
    reach the final top-``n`` (``TakeOrderedAndProject``, a bounded heap per task).
    """
    ev = tagged_events(event_rows, VENUE_SOURCES, ["venue", "event", "date"]).filter(F.col("venue").isNotNull())
    counts = ev.groupBy("venue").agg(_distinct_count("event", "date").alias("events"))
    top = counts.orderBy(F.col("events").desc(), F.col("venue").asc()).limit(n)
    w = Window.orderBy(F.col("events").desc(), F.col("venue").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "venue", "events")


def venue_location_conflicts(event_rows: DataFrame) -> DataFrame:
    """Venues placed in more than one (city, state, country), NULL parts equal."""
    ev = tagged_events(event_rows, VENUE_SOURCES, ["venue", "city", "state", "country"]).filter(
        F.col("venue").isNotNull()
        & (F.col("city").isNotNull() | F.col("state").isNotNull() | F.col("country").isNotNull())
    )
    return (
        ev.groupBy("venue")
        .agg(_distinct_count("city", "state", "country").alias("locations"))
        .filter(F.col("locations") > 1)
    )


def listing_event_reconciliation(listing_rows: DataFrame, event_rows: DataFrame) -> DataFrame:
    """Names on one side only, and dates that disagree, between the KCL stats
    listing and the KCL event list."""
    listing = (
        listing_rows.select(
            F.col("event_name").alias("name"),
            P.parse_date("event_date", P.LISTING_DATE_FORMATS).alias("d"),
        )
        .filter(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.min("d").alias("listing_date"))
        .withColumn("in_listing", F.lit(True))
    )
    events = (
        P.processed_events_kestrel(event_rows)
        .select(F.col("event").alias("name"), "date")
        .filter(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.min("date").alias("list_date"))
        .withColumn("in_list", F.lit(True))
    )
    both = listing.join(events, on="name", how="full_outer")
    return both.select(
        "name",
        F.coalesce("in_listing", F.lit(False)).alias("in_listing"),
        F.coalesce("in_list", F.lit(False)).alias("in_list"),
        "listing_date",
        "list_date",
        F.when(
            F.col("listing_date").isNotNull() & F.col("list_date").isNotNull(),
            F.col("listing_date") == F.col("list_date"),
        ).alias("date_match"),
    )


# --- raw rows ----------------------------------------------------------------


def location_shape_audit(event_rows: DataFrame) -> DataFrame:
    """Raw event rows whose location does not split into three comma parts."""
    parts = F.size(F.split(F.col("location"), ",", -1))
    return (
        event_rows.filter(F.col("location").isNotNull())
        .select("promotion", parts.cast("int").alias("parts"))
        .filter(F.col("parts") != 3)
        .groupBy("promotion", "parts")
        .agg(F.count("*").alias("rows"))
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Non-NULL and NULL count of every column, as one long table.

    One pass computes all counts in a single aggregate row; ``stack`` turns it
    into one row per column.
    """
    cols = df.columns
    wide = df.agg(F.count("*").alias("_n"), *[F.count(F.col(c)).alias(f"_c{i}") for i, c in enumerate(cols)])
    pairs = ", ".join(f"'{c}', _c{i}" for i, c in enumerate(cols))
    long = wide.selectExpr("_n", f"stack({len(cols)}, {pairs}) as (column_name, non_null)")
    return long.select("column_name", "non_null", (F.col("_n") - F.col("non_null")).alias("nulls"))


def result_link_counts(fight_rows: DataFrame) -> DataFrame:
    """Fight rows per (promotion, link), most frequent first."""
    return (
        fight_rows.groupBy("promotion", "link")
        .agg(F.count("*").alias("fights"))
        .orderBy(F.col("fights").desc(), F.col("link").asc_nulls_first(), F.col("promotion").asc())
    )


def result_table_widths(payloads: DataFrame) -> DataFrame:
    """Header and row widths of the stored result tables.

    Each payload row is summarised inside the row first (its distinct row
    widths and how many rows have each), so no row id is needed to count the
    payloads contributing to a width pair.
    """
    rows = F.col("rows")
    widths = F.array_distinct(F.transform(rows, lambda r: F.size(r["cells"])))
    per_width = F.transform(
        widths,
        lambda w: F.struct(
            w.alias("cells_width"),
            F.size(F.filter(rows, lambda r: F.size(r["cells"]) == w)).alias("n"),
        ),
    )
    header_width = F.when(F.col("header").isNotNull(), F.size("header"))
    return (
        payloads.filter(rows.isNotNull())
        .select(header_width.cast("int").alias("header_width"), F.explode(per_width).alias("w"))
        .select(
            "header_width",
            F.when(F.col("w.cells_width") >= 0, F.col("w.cells_width")).cast("int").alias("cells_width"),
            "w.n",
        )
        .groupBy("header_width", "cells_width")
        .agg(F.sum("n").cast("bigint").alias("rows"), F.count("*").alias("payloads"))
    )


def fighter_name_variants(fight_rows: DataFrame) -> DataFrame:
    """Name keys (white space and case folded) spelled more than one way."""
    names = fight_rows.select(F.explode(F.array("winner", "loser")).alias("raw")).filter(F.col("raw").isNotNull())
    return (
        names.select(name_key("raw").alias("name_key"), "raw")
        .filter(F.col("name_key") != "")
        .groupBy("name_key")
        .agg(F.count_distinct("raw").alias("spellings"), F.count("*").alias("occurrences"))
        .filter(F.col("spellings") >= 2)
    )


# --- the yearly series ---------------------------------------------------------------


def year_bounds(market_sizes: DataFrame) -> DataFrame:
    """First and last year per (market, month), compared as integers."""
    return market_sizes.groupBy("market", "month").agg(
        F.min(F.col("year").cast("int")).alias("ymin"), F.max(F.col("year").cast("int")).alias("ymax")
    )


def densify_market_years(market_sizes: DataFrame) -> DataFrame:
    """Every year between each (market, month)'s first and last, summed sizes,
    0 for missing years."""
    summed = market_sizes.groupBy("market", "month", F.col("year").cast("int").alias("year")).agg(
        F.sum(F.coalesce(F.col("size").cast("bigint"), F.lit(0))).alias("size")
    )
    return densify_periods(summed, ["market", "month"], "year", "size")


def market_year_change(market_sizes: DataFrame) -> DataFrame:
    """Previous year's size and the difference, on the densified series."""
    dense = densify_market_years(market_sizes)
    return period_delta(dense, ["market", "month"], "year", "size", "prev_year", "yoy_growth")


# --- the catalogue -------------------------------------------------------------


def fighter_sides(catalogue: DataFrame, *cols: str) -> DataFrame:
    """One row per named side of each fight row: ``fighter`` plus ``cols``.

    Names are normalised (no-break spaces to spaces, outer white space
    removed); empty and NULL names are dropped.
    """
    sides = catalogue.select(
        *cols,
        F.explode(F.array(fighter_name("winner"), fighter_name("loser"))).alias("fighter"),
    )
    return sides.filter(F.col("fighter").isNotNull())


def fighter_results(catalogue: DataFrame, *cols: str) -> DataFrame:
    """One row per named side of each fight row: ``fighter``, its ``fights``, ``wins``,
    ``losses``, ``draws`` and ``no_contests`` there (0 or 1), and ``cols``."""
    w, l = fighter_name("winner"), fighter_name("loser")
    method = F.col("method")
    draw = F.coalesce(method.startswith("Draw"), F.lit(False))
    nc = F.coalesce(method.startswith("No Contest"), F.lit(False)) & ~draw
    decided = ~draw & ~nc

    def side(name: Column, fights: Column, win: Column, loss: Column) -> Column:
        return F.struct(
            name.alias("fighter"),
            fights.cast("int").alias("fights"),
            win.cast("int").alias("wins"),
            loss.cast("int").alias("losses"),
            draw.cast("int").alias("draws"),
            nc.cast("int").alias("no_contests"),
        )

    # A row naming the same fighter on both sides is one fight for that name.
    loser_new = F.coalesce(l != w, F.lit(True))
    sides = catalogue.select(
        *cols,
        F.explode(
            F.array(
                side(w, F.lit(True), decided, F.lit(False)),
                side(l, loser_new, F.lit(False), decided),
            )
        ).alias("s"),
    )
    return sides.filter(F.col("s.fighter").isNotNull()).select(*cols, "s.*")


def fighter_records(catalogue: DataFrame) -> DataFrame:
    """Wins, losses, draws and no-contests per fighter name."""
    return fighter_results(catalogue).groupBy("fighter").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("fights", "wins", "losses", "draws", "no_contests")]
    )


def fighter_career_span(catalogue: DataFrame) -> DataFrame:
    """First and last fight date and distinct events per fighter."""
    sides = fighter_sides(catalogue, "organization", "event", "date")
    return sides.groupBy("fighter").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        _distinct_count("organization", "event", "date").alias("events"),
    )


def rematches(catalogue: DataFrame) -> DataFrame:
    """Unordered fighter pairs who met at least twice."""
    w, l = fighter_name("winner"), fighter_name("loser")
    met = catalogue.filter(w != l).select(F.least(w, l).alias("fighter_a"), F.greatest(w, l).alias("fighter_b"), "date")
    return (
        met.groupBy("fighter_a", "fighter_b")
        .agg(F.count("*").alias("meetings"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
        .filter(F.col("meetings") >= 2)
    )


def opponent_graph_components(catalogue: DataFrame) -> DataFrame:
    """Connected groups of fighters who fought each other."""
    w, l = fighter_name("winner"), fighter_name("loser")
    # Nodes and edges both come from these pairs: materialise them once so the
    # catalogue is not rebuilt for each.
    shared_dir(catalogue.sparkSession)
    named = catalogue.select(w.alias("a"), l.alias("b")).checkpoint()
    nodes = named.select(F.explode(F.array("a", "b")).alias("node")).filter(F.col("node").isNotNull())
    edges = named.filter(F.col("a").isNotNull() & F.col("b").isNotNull()).select(
        F.col("a").alias("src"), F.col("b").alias("dst")
    )
    comps = connected_components(nodes, edges)
    return comps.select(F.col("node").alias("fighter"), "component", F.col("size").cast("bigint"))


def approx_distinct_fighters(catalogue: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct fighter names per (organization, year).

    An HLL sketch per group (DataSketches, ``2**lg_k`` buckets, about 0.8%
    standard error); sketches merge across tasks, so this is one partial
    aggregation and no distinct shuffle.  Small groups stay in the sketch's
    exact coupon modes.
    """
    sides = fighter_sides(catalogue.filter(F.col("date").isNotNull()), "organization", "date")
    return sides.groupBy("organization", F.year("date").alias("year")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("fighter", lg_k)).cast("bigint").alias("fighters")
    )


def promotion_year_summary(catalogue: DataFrame) -> DataFrame:
    """Events, fights and attendance per organization and calendar year.

    Attendance is summed over events, each event counted once with the largest
    attendance on its rows, so an event's many fight rows do not multiply it.
    """
    per_event = (
        catalogue.filter(F.col("date").isNotNull())
        .groupBy("organization", "event", "date")
        .agg(F.count("winner").alias("fights"), F.max("attendance").alias("attendance"))
    )
    return per_event.groupBy("organization", F.year("date").alias("year")).agg(
        F.count("*").alias("events"),
        F.sum("fights").cast("bigint").alias("fights"),
        F.sum("attendance").cast("bigint").alias("attendance"),
    )


def attendance_change_by_promotion(catalogue: DataFrame) -> DataFrame:
    """Yearly attendance per organization, gaps filled with 0, with the
    previous year's value and the difference."""
    yearly = promotion_year_summary(catalogue).select(
        "organization", "year", F.coalesce("attendance", F.lit(0)).cast("bigint").alias("attendance")
    )
    dense = densify_periods(yearly, ["organization"], "year", "attendance")
    return period_delta(dense, ["organization"], "year", "attendance", "prev_year", "change")


def finish_method_shares(catalogue: DataFrame) -> DataFrame:
    """Share of fights by finish family per organization."""
    family = F.trim(F.substring_index(F.col("method"), " (", 1))
    counts = (
        catalogue.filter(F.col("method").isNotNull())
        .groupBy("organization", family.alias("family"))
        .agg(F.count("*").alias("fights"))
    )
    total = F.sum("fights").over(Window.partitionBy("organization"))
    return counts.select("organization", "family", "fights", (F.col("fights") / total).alias("share"))


def fight_duration_by_weight_class(catalogue: DataFrame) -> DataFrame:
    """Average stopping round and clock time per organization and weight class."""
    return (
        catalogue.filter(F.col("round").isNotNull() & F.col("time").isNotNull())
        .groupBy("organization", "weight_class")
        .agg(
            F.count("*").alias("fights"),
            F.avg("round").alias("mean_round"),
            F.avg("time").alias("mean_time"),
        )
    )


def card_section_counts(catalogue: DataFrame) -> DataFrame:
    """Fights and distinct events per card section label and organization."""
    return (
        catalogue.filter(F.col("fight_card").isNotNull())
        .groupBy("organization", "fight_card")
        .agg(F.count("*").alias("fights"), _distinct_count("event", "date").alias("events"))
    )
