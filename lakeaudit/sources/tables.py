"""Named tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The business datasets the profiler and audits look at.
BUSINESS_TABLES = ("contact_events", "postal_returns", "gift_receipts", "exchange_rates")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, names=BUSINESS_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}
