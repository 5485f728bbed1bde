"""Loading the raw input tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "promotions",
    "web_pages",
    "archive_pages",
    "event_rows",
    "fight_rows",
    "result_payloads",
    "listing_rows",
    "market_sizes",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``.

    Parquet keeps the scan columnar: later ``select``/``filter`` calls reach the
    reader as column pruning and pushed filters.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
