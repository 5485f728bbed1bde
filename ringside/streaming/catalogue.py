"""The event-fight catalogue kept current while its inputs arrive.

Event rows, fight rows and result payloads are read as one stream, so a batch may hold
rows of all three and is finished or repeated as a whole.  A new row can change rows that
were published long before: an event's first fight replaces its row without one, a
late event takes up earlier fights, and a row of the KCL list can change what others at
the same venue were filled from.  So every batch

1. is added to logs of typed rows, fights by the bucket of their event's name;
2. finds the buckets of the catalogue that it can change: those of its own events, of the
   events that its fights' names link to, and of the KCL events whose repaired row is
   no longer the same;
3. works these buckets out anew from the logs, reading only fights that link to them;
4. writes them as a new version, and last the list of which version holds each bucket.

Everything lies in one folder that the caller names.  A batch reads the list that the
batch before it left, and writes only folders named by its own number.  When it is run
again after a stop it replaces them, so nothing is lost and nothing is counted twice.
Readers of the catalogue see the last finished list.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ringside.plans import linked as L
from ringside.plans import processed as P
from ringside.plans.catalogue import CATALOGUE_COLUMNS, union_tagged
from ringside.session import last_finished
from ringside.streaming.ingest import run_stream, table_stream

SOURCES = ("event_rows", "fight_rows", "result_payloads")
LINKED = ("VEL", "BRW", "TDW")
KESTREL = "KCL"
#: Name under which the list of versions has the repaired KCL events.
KESTREL_EVENTS = "KCL events"
BUCKETS = 32

CATALOGUE_SCHEMA = """organization string, event_num string, event string, date date, venue string,
city string, state string, country string, attendance int, weight_class string, winner string, loser string,
method string, round int, time double, notes string, fight_card string, event_name string, link string, bucket int"""

Versions = dict[tuple[str, int], int]


def bucket_of(name: Column | str) -> Column:
    """The bucket of an event's name, fixed for good."""
    return F.pmod(F.xxhash64(name), F.lit(BUCKETS)).cast("int")


def published_name(promotion: str) -> Column:
    """The name that an event has in the catalogue."""
    return L.vel_event_name(F.col("event")) if promotion == "VEL" else F.col("event")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


@dataclass
class CatalogueState:
    """The stored state of one catalogue, and the work of one batch on it."""

    spark: SparkSession
    folder: str

    # --- stored tables -----------------------------------------------------------

    def _write(self, rows: DataFrame, table: str, batch: int, *by: str) -> None:
        path = f"{self.folder}/{table}/batch={batch}"
        rows.write.mode("overwrite").partitionBy(*by).parquet(path)

    def _log(self, table: str, schema: T.StructType, upto: int) -> DataFrame:
        """A log's rows of all batches up to ``upto``."""
        whole = T.StructType([*schema.fields, T.StructField("batch", T.IntegerType())])
        return self.spark.read.schema(whole).parquet(f"{self.folder}/{table}").filter(F.col("batch") <= upto)

    def versions(self, batch: int) -> Versions:
        """Which version holds each bucket, as ``batch`` left it."""
        if batch < 0:
            return {}
        rows = self.spark.read.parquet(f"{self.folder}/versions/batch={batch}").collect()
        return {(r.organization, r.bucket): r.version for r in rows}

    def last_batch(self) -> int:
        """The last batch that was finished, or -1."""
        return last_finished(self.spark, f"{self.folder}/versions", "batch")

    def _version(self, table: str, batch: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}/batch={batch}")

    def read(self) -> DataFrame:
        """The catalogue as the last finished batch left it (unsorted)."""
        held = {k: v for k, v in self.versions(self.last_batch()).items() if k[0] != KESTREL_EVENTS}
        if not held:
            return self.spark.createDataFrame([], CATALOGUE_SCHEMA).select(*CATALOGUE_COLUMNS)
        root = f"{self.folder}/catalogue"
        paths = [f"{root}/batch={version}/organization={name}/bucket={bucket}" for (name, bucket), version in held.items()]
        return self.spark.read.schema(CATALOGUE_SCHEMA).option("basePath", root).parquet(*paths).select(*CATALOGUE_COLUMNS)

    # --- one batch -----------------------------------------------------------------

    def add(self, rows: DataFrame, batch: int) -> None:
        """Take in one batch of the three sources and publish what it changes."""
        events, fights, payloads = (rows.filter(F.col(s).isNotNull()).select(f"{s}.*") for s in SOURCES)
        self._write(events, "events", batch)
        typed = [P.processed_results(fights, code).withColumn("promotion", F.lit(code)) for code in LINKED]
        typed.append(P.processed_payload_results(payloads).withColumn("promotion", F.lit(KESTREL)))
        results = _union(typed).withColumn("bucket", bucket_of("event_name"))
        self._write(results, "fights", batch, "promotion", "bucket")
        logged = self._log("fights", results.schema, batch)
        new = logged.filter(F.col("batch") == batch)
        self._write(new.select("promotion", "event_name").distinct(), "names", batch)

        every_event = self._log("events", events.schema, batch)
        names = self._log("names", new.select("promotion", "event_name").schema, batch).drop("batch").distinct()
        versions = self.versions(batch - 1)
        parts, changed = {}, []
        for code in LINKED:
            all_events = P.processed_events(every_event, code).withColumn("bucket", bucket_of(published_name(code)))
            found = self._changed(every_event, names, code, batch)
            if found:
                changed += [(code, bucket) for bucket in found]
                parts[code] = self._linked(all_events.filter(F.col("bucket").isin(found)), names, logged, code)
        found = self._changed_kestrel(every_event, new, versions, batch)
        if found:
            changed += [(KESTREL, bucket) for bucket in found]
            of_code = (F.col("promotion") == KESTREL) & F.col("bucket").isin(found)
            kestrel = self._version("kestrel_events", versions[KESTREL_EVENTS, -1]).filter(F.col("bucket").isin(found))
            bouts = logged.filter(of_code).select("event_id", "event_name", "fight_card", *P.RESULT_VALUE_COLUMNS)
            parts[KESTREL] = L.join_kestrel(kestrel, bouts)

        for key in changed:
            versions.pop(key, None)
        if parts:
            all_columns = self.spark.createDataFrame([], CATALOGUE_SCHEMA).drop("bucket")
            out = _union([all_columns, union_tagged(parts)]).select(*CATALOGUE_COLUMNS)
            out = out.withColumn("bucket", bucket_of("event"))
            # One file or a few for each bucket, and several tasks for a large one.
            self._write(out.hint("rebalance", "organization", "bucket"), "catalogue", batch, "organization", "bucket")
            written = self.spark.read.schema(CATALOGUE_SCHEMA).parquet(f"{self.folder}/catalogue/batch={batch}")
            versions |= {(r.organization, r.bucket): batch for r in written.select("organization", "bucket").distinct().collect()}
        listed = [(name, bucket, version) for (name, bucket), version in versions.items()]
        table = self.spark.createDataFrame(listed, "organization string, bucket int, version int")
        self._write(table.coalesce(1), "versions", batch)

    def _changed(self, every_event: DataFrame, names: DataFrame, code: str, batch: int) -> list[int]:
        """Buckets with new events, or with events that names of new fights link to."""
        found = P.processed_events(every_event.filter(F.col("batch") == batch), code).select(published_name(code).alias("event"))
        if batch > 0:
            names = self._log("names", names.schema, batch).filter((F.col("batch") == batch) & (F.col("promotion") == code))
            earlier = P.processed_events(every_event.filter(F.col("batch") < batch), code)
            linked = L.linkage_pairs(earlier, names.select("event_name"), code)
            found = found.unionByName(linked.select(published_name(code).alias("event")))
        return sorted(r.bucket for r in found.select(bucket_of("event").alias("bucket")).distinct().collect())

    def _linked(self, events: DataFrame, names: DataFrame, fights: DataFrame, code: str) -> DataFrame:
        """``events`` with the fights that link to them, reading no other buckets."""
        events = events.drop("bucket")
        pairs = L.linkage_pairs(events, names.filter(F.col("promotion") == code), code)
        needed = [r.bucket for r in pairs.select(bucket_of("event_name").alias("bucket")).distinct().collect()]
        fights = fights.filter((F.col("promotion") == code) & F.col("bucket").isin(needed))
        return L.link_promotion(events, fights.select(*P.RESULT_PROFILES[code].columns), code, pairs)

    def _changed_kestrel(self, every_event: DataFrame, new: DataFrame, versions: Versions, batch: int) -> list[int]:
        """Buckets of KCL events that were repaired differently or got new results.

        The list is repaired as a whole, since a row can change others far away; it is
        much smaller than the fights, which are read for changed buckets only."""
        kestrel = F.col("promotion") == KESTREL
        found = {r.bucket for r in new.filter(kestrel).select("bucket").distinct().collect()}
        before = versions.get((KESTREL_EVENTS, -1))
        if before is None or not every_event.filter(kestrel & (F.col("batch") == batch)).isEmpty():
            self._write(P.processed_events_kestrel(every_event).withColumn("bucket", bucket_of("event")), "kestrel_events", batch)
            versions[KESTREL_EVENTS, -1] = batch
            old = {} if before is None else _checksums(self._version("kestrel_events", before))
            now = _checksums(self._version("kestrel_events", batch))
            found |= {bucket for bucket in now if now[bucket] != old.get(bucket)}
        return sorted(found)


def _checksums(rows: DataFrame) -> dict[int, tuple]:
    """For each bucket a checksum of its rows, whatever their order."""
    columns = [c for name in rows.columns for c in (F.col(name), F.col(name).isNull())]
    total = F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))
    return {r.bucket: (r.n, r.total) for r in rows.groupBy("bucket").agg(F.count("*").alias("n"), total.alias("total")).collect()}


def stream_catalogue(spark: SparkSession, folder: str, state: str, files_per_trigger: int = 1) -> DataFrame:
    """Take in what has arrived in ``folder`` since the last call and return the catalogue.

    ``state`` is a folder of the caller's, empty at first, that holds the catalogue
    and all that is needed to go on after a stop.  Rows may arrive in any order and
    any number of batches; the result is the same as from all rows at once.
    """
    kept = CatalogueState(spark, state.rstrip("/"))
    streams = [
        table_stream(spark, folder, name, files_per_trigger).select(F.struct("*").alias(name)) for name in SOURCES
    ]
    run_stream(_union(streams), kept.add, f"{kept.folder}/checkpoint")
    return kept.read()
