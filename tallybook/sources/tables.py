"""Readers for the ledger's stored tables (Parquet)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_COLUMNS = ["seq", "feed_id", "ts", "type", "client", "tx", "amount"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The transaction feed ``ledger_feed``: one row per received row, ``seq`` ordered."""
    return read_table(spark, folder, "ledger_feed").select(*FEED_COLUMNS)
