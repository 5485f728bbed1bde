"""The catalogue published as linked tables of events, fighters and bouts.

Each publication is written to a folder of its own, checked there, and only then listed as
finished.  A publication that fails its checks is never listed, so readers keep the
one before.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringside.functions import content_id, fighter_name
from ringside.session import last_finished, stored

TABLES = ("events", "fighters", "bouts")
BOUT_FACTS = ["weight_class", "method", "round", "time", "fight_card"]
EVENT_FACTS = ["event_num", "venue", "city", "state", "country", "attendance"]


def star_tables(catalogue: DataFrame) -> dict[str, DataFrame]:
    """Events, fighters and bouts; ids follow from names and dates alone."""
    key = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("organization", "event", "date")]
    rows = catalogue.select(
        content_id(F.concat_ws("|", *key)).alias("event_id"), "organization", "event", "date", *EVENT_FACTS,
        fighter_name("winner").alias("winner"), fighter_name("loser").alias("loser"), *BOUT_FACTS,
    )
    rows = stored(rows, "star")
    # An event's rows may differ in its facts; all are taken from one of them.
    facts = F.max(F.struct("organization", "event", "date", *EVENT_FACTS)).alias("facts")
    events = rows.groupBy("event_id").agg(facts).select("event_id", "facts.*")
    # Ids of fighters are longer than names, so they are made where they are written.
    names = rows.select(F.explode(F.array("winner", "loser")).alias("name")).filter("name is not null").distinct()
    fighters = names.select(content_id("name").alias("fighter_id"), "name")
    bouts = rows.filter("winner is not null or loser is not null").select(
        "event_id", content_id("winner").alias("winner_id"), content_id("loser").alias("loser_id"), *BOUT_FACTS
    )
    return {"events": events, "fighters": fighters, "bouts": bouts}


def id_uses(tables: dict[str, DataFrame]) -> DataFrame:
    """Each event and fighter id with the number of rows its own table has for it, and whether
    bouts have it as event, winner or loser.  Every table is read once."""
    events, fighters, bouts = (tables[name] for name in TABLES)

    def found(kind: str, id: str, place: str) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.col(id).alias("id"), F.lit(place).alias("place"))

    uses = bouts.select(
        F.inline(F.array(found("event", "event_id", "event"), found("fighter", "winner_id", "winner"), found("fighter", "loser_id", "loser")))
    ).filter("kind = 'event' or id is not null")
    ids = (
        events.select(found("event", "event_id", "table").alias("id"))
        .unionByName(fighters.select(found("fighter", "fighter_id", "table").alias("id")))
        .select("id.*")
        .unionByName(uses)
    )
    return ids.groupBy("kind", "id").agg(
        F.count_if(F.col("place") == "table").alias("listed"),
        *[F.max(F.col("place") == place).alias(place) for place in ("event", "winner", "loser")],
    )


def broken_rules(tables: dict[str, DataFrame]) -> list[str]:
    """The checks that the tables fail: ids are unique, and bouts refer to what exists."""
    repeated = F.col("listed") > 1
    missing = (F.col("listed") == 0) | F.col("id").isNull()
    checks = {
        "event ids are not unique": repeated & (F.col("kind") == "event"),
        "fighter ids are not unique": repeated & (F.col("kind") == "fighter"),
        "bouts refer to events that don't exist": missing & F.col("event"),
        "bouts refer to a winner_id that doesn't exist": missing & F.col("winner"),
        "bouts refer to a loser_id that doesn't exist": missing & F.col("loser"),
    }
    failed = id_uses(tables).agg(*[F.max(failing).alias(rule) for rule, failing in checks.items()]).first()
    return [rule for rule in checks if failed[rule]]


def publish(tables: dict[str, DataFrame], folder: str) -> int:
    """Write the tables to ``folder`` as its next publication and return its number.

    Raises ``ValueError`` and leaves the last publication in place if a check fails.
    """
    spark = tables["events"].sparkSession
    number = last_finished(spark, f"{folder}/finished", "publication") + 1
    at = f"{folder}/tables/publication={number}-{time.time_ns()}"
    for name in TABLES:
        tables[name].write.parquet(f"{at}/{name}")
    broken = broken_rules({name: spark.read.parquet(f"{at}/{name}") for name in TABLES})
    if broken:
        raise ValueError("not published: " + "; ".join(broken))
    spark.createDataFrame([(at,)], "path string").coalesce(1).write.parquet(f"{folder}/finished/publication={number}")
    return number


def published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the last finished publication."""
    number = last_finished(spark, f"{folder}/finished", "publication")
    if number < 0:
        raise ValueError(f"nothing has been published in {folder}")
    path = spark.read.parquet(f"{folder}/finished/publication={number}").first().path
    return spark.read.parquet(f"{path}/{name}")
