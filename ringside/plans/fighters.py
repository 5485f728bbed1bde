"""What fighters had done before a bout, their streaks and their strength.

Histories are worked out on one row for each fighter and day, so a fighter's window holds
at most as many rows as there are days, however often the fighter is named.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringside.functions import fighter_name
from ringside.operators.near_names import close_names
from ringside.operators.ranking import passed_scores
from ringside.plans.analytics import fighter_results
from ringside.session import stored


def _decided():
    method = F.coalesce("method", F.lit(""))
    return ~method.startswith("Draw") & ~method.startswith("No Contest")


def _bouts(catalogue: DataFrame) -> DataFrame:
    """Rows that name two different fighters, names cleaned."""
    named = catalogue.withColumns({"winner": fighter_name("winner"), "loser": fighter_name("loser")})
    return named.filter("winner != loser")


def tale_of_the_tape(catalogue: DataFrame) -> DataFrame:
    """Every dated bout with both fighters' record, days off and meetings before that day.

    Bouts of the same day never count for each other; repeated rows count each time.
    """
    bouts = _bouts(catalogue).filter("date is not null").select("organization", "event", "date", "method", "winner", "loser")
    # Even numbers: a winner's side has its bout's number, a loser's side the one after it.
    bouts = stored(bouts.withColumn("bout", 2 * F.monotonically_increasing_id()), "bouts")
    won, none = _decided().cast("long"), F.lit(0).cast("long")
    sides = bouts.select(
        "date",
        F.inline(
            F.array(
                F.struct(F.col("winner").alias("fighter"), won.alias("wins"), none.alias("losses"), F.col("bout").alias("side")),
                F.struct(F.col("loser").alias("fighter"), none.alias("wins"), won.alias("losses"), (F.col("bout") + 1).alias("side")),
            )
        ),
    )
    days = sides.groupBy("fighter", "date").agg(F.sum("wins").alias("wins"), F.sum("losses").alias("losses"), F.collect_list("side").alias("sides"))
    by_day = Window.partitionBy("fighter").orderBy("date")
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)

    def earlier(name: str):
        return F.coalesce(F.sum(name).over(before), F.lit(0)).alias(name)

    days = days.select("sides", earlier("wins"), earlier("losses"), F.date_diff("date", F.lag("date").over(by_day)).alias("days_off"))
    facts = days.select(F.explode("sides").alias("side"), "wins", "losses", "days_off")

    pair = Window.partitionBy(F.least("winner", "loser"), F.greatest("winner", "loser")).orderBy("date")
    met = bouts.select(F.col("bout").alias("side"), (F.rank().over(pair) - 1).cast("long").alias("earlier_meetings"))

    # Only these numbers move until every bout has its own; its names and texts move once.
    bout = F.col("side") - F.col("side") % 2
    facts = facts.unionByName(met, allowMissingColumns=True).groupBy(bout.alias("bout")).agg(
        *[
            F.max(F.when(F.col("side") % 2 == odd, F.col(name))).alias(f"{side}_{name}")
            for name in ("wins", "losses", "days_off")
            for odd, side in enumerate(("winner", "loser"))
        ],
        F.max("earlier_meetings").alias("earlier_meetings"),
    )
    return bouts.join(facts, "bout").select(
        "organization", "event", "date", "method", "winner", "loser", "winner_wins", "winner_losses", "loser_wins",
        "loser_losses", "winner_days_off", "loser_days_off", "earlier_meetings",
    )


def winning_streaks(catalogue: DataFrame) -> DataFrame:
    """Each fighter's longest winning streak, when it ran, and the current one.

    A day counts as won if all the fighter's results on it are wins.  Days without a
    win cut a fighter's days into stretches; a streak is what is won in one of them.
    """
    results = fighter_results(catalogue.filter("date is not null"), "date")
    days = results.groupBy("fighter", "date").agg(
        F.sum("wins").alias("wins"), (F.sum(F.col("losses") + F.col("draws") + F.col("no_contests")) == 0).alias("won")
    )
    so_far = Window.partitionBy("fighter").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = (
        days.withColumn("stretch", F.sum((~F.col("won")).cast("long")).over(so_far))
        .groupBy("fighter", "stretch")
        .agg(
            F.coalesce(F.sum(F.when(F.col("won"), F.col("wins"))), F.lit(0)).alias("length"),
            F.min(F.when(F.col("won"), F.col("date"))).alias("start"),
            F.max(F.when(F.col("won"), F.col("date"))).alias("end"),
        )
    )
    # The earliest of equally long ones is the one with the lowest number.
    longest = F.max_by(F.struct("length", "start", "end"), F.struct("length", -F.col("stretch")))
    return (
        stretches.groupBy("fighter")
        .agg(longest.alias("best"), F.max_by("length", "stretch").alias("current"))
        .select(
            "fighter",
            F.col("best.length").alias("longest"),
            F.when(F.col("best.length") > 0, F.col("best.start")).alias("longest_from"),
            F.when(F.col("best.length") > 0, F.col("best.end")).alias("longest_to"),
            "current",
        )
    )


def fighter_strength(catalogue: DataFrame) -> DataFrame:
    """Fighters rated by whom they beat: each loser's score goes to those who won."""
    wins = stored(_bouts(catalogue).filter(_decided()).groupBy("winner", "loser").agg(F.count("*").alias("wins")), "wins")
    scores = passed_scores(wins.select(F.col("loser").alias("giver"), F.col("winner").alias("taker"), F.col("wins").alias("weight")))
    none = F.lit(0).cast("long")
    record = (
        wins.select(F.col("winner").alias("node"), "wins", none.alias("losses"))
        .unionByName(wins.select(F.col("loser").alias("node"), none.alias("wins"), F.col("wins").alias("losses")))
        .groupBy("node")
        .agg(F.sum("wins").alias("wins"), F.sum("losses").alias("losses"))
    )
    return scores.join(record, "node").select(F.col("node").alias("fighter"), "score", "wins", "losses")


def likely_same_fighters(catalogue: DataFrame) -> DataFrame:
    """Pairs of nearly equal fighter names that may be one person.

    Names that met, or that fought on one day, belong to two people and are left out.
    """
    named = stored(
        catalogue.select("date", "weight_class", "method", fighter_name("winner").alias("winner"), fighter_name("loser").alias("loser")), "named"
    )
    sides = fighter_results(named, "date", "weight_class")
    fights = stored(sides.groupBy("fighter").agg(F.sum("fights").cast("long").alias("fights")), "fights")
    pairs = stored(close_names(fights.select(F.col("fighter").alias("name"))), "close-names")

    def of(side: str, table: DataFrame) -> DataFrame:
        return table.withColumnRenamed("fighter", f"name_{side}")

    def both(column: str) -> DataFrame:
        """Pairs with each value of ``column`` that both names have."""
        values = sides.select("fighter", column).filter(F.col(column).isNotNull()).distinct()
        return pairs.join(of("a", values), "name_a").join(of("b", values), ["name_b", column]).select("name_a", "name_b", column)

    met = named.select(F.least("winner", "loser").alias("name_a"), F.greatest("winner", "loser").alias("name_b"))
    classes = both("weight_class").groupBy("name_a", "name_b").agg(F.count("*").alias("shared_classes"))
    return (
        pairs.join(met.unionByName(both("date").drop("date")), ["name_a", "name_b"], "left_anti")
        .join(classes, ["name_a", "name_b"], "left")
        .join(of("a", fights.withColumnRenamed("fights", "fights_a")), "name_a")
        .join(of("b", fights.withColumnRenamed("fights", "fights_b")), "name_b")
        .select(
            F.col("name_a").alias("fighter_a"), F.col("name_b").alias("fighter_b"), "edits", "fights_a", "fights_b",
            F.coalesce("shared_classes", F.lit(0)).alias("shared_classes"),
        )
    )
