"""Jobs whose number of tasks follows the number of rows."""

from pyspark.sql import functions as F

from ringside import datasets as D
from ringside import session

SETTINGS = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.files.openCostInBytes")


def test_more_rows_are_grouped_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_A_TASK", 100)
    before = [spark.conf.get(key, None) for key in SETTINGS]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        with session.tasks_for(spark, 4000):
            groups = session.stored(spark.range(4000).groupBy(F.col("id").cast("string").alias("name")).count().withColumn("task", F.spark_partition_id()), "groups")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sizes = [r["count"] for r in groups.groupBy("task").count().collect()]
    assert sum(sizes) == 4000 and len(sizes) == 40 and max(sizes) < 200
    assert [spark.conf.get(key, None) for key in SETTINGS] == before


def test_fighters_are_grouped_by_more_tasks_if_there_are_more_fights(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_A_TASK", 100)
    fights = spark.range(1000).selectExpr("concat('Winner ', id) as winner", "concat('Loser ', id) as loser", "'KO' as method", "date'2020-01-01' as date")
    monkeypatch.setattr(D, "_sides", lambda spark, root: 2000)
    monkeypatch.setattr(D, "_catalogue", lambda spark, root: fights)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for dataset in (D.fighter_records, D.winning_streaks):
            files = dataset(spark, "").groupBy(F.input_file_name()).count().collect()
            assert sum(r["count"] for r in files) == 2000 and len(files) == 20
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
