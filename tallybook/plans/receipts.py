"""Receipts for delivered partner files: what became of each file and of its lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.functions.text import MONEY
from tallybook.operators.classify import ledger_rows
from tallybook.operators.ledger import Ledger
from tallybook.operators.pieces import large_clients
from tallybook.plans.reports import transaction_outcomes
from tallybook.session import stored
from tallybook.sources import csv_feed
from tallybook.sources.sinks import write_table
from tallybook.sources.tables import read_table

REASONS = {"bad_header": "header", "bad_field_count": "fields", "bad_key": "key"}
SKIPPED = ("bad_amount", "unknown_type")


def file_receipts(lines: DataFrame, partner_feeds: DataFrame) -> DataFrame:
    """One row per delivered file: accepted (no ``reason``) or the first fault and its line.

    All accepted files are replayed together, in the order in which feeds are merged. Each data
    line was ``skipped`` (unreadable), ``refused`` by the ledger or ``applied``; ``net`` is what the
    file's lines changed in the clients' totals. A file whose feed is not registered has no partner code.
    """
    sizes = lines.groupBy("file_path").agg(F.count(F.when(F.col("line_no") > 1, 1)).alias("lines"))
    files = csv_feed.check_files(lines).join(partner_feeds.select("feed_id", "partner_code"), "feed_id", "left").join(sizes, "file_path")

    merged = stored(csv_feed.union_partner_feeds(lines, partner_feeds), "merged-files")
    feed = csv_feed.as_feed(merged)
    fates = transaction_outcomes(feed, Ledger(ledger_rows(feed), large=large_clients(feed))).select(
        F.col("seq").alias("ord"), F.when(F.col("outcome").isin(*SKIPPED), "skipped").when(F.col("outcome") == "applied", "applied")
        .otherwise("refused").alias("fate"), (F.col("d_available") + F.col("d_held")).alias("change"))
    counts = merged.select("file_path", "ord").join(fates, "ord").groupBy("file_path").agg(
        *[F.count(F.when(F.col("fate") == fate, 1)).alias(fate) for fate in ("skipped", "refused", "applied")], F.sum("change").alias("net"))

    reason = F.create_map(*[F.lit(part) for pair in REASONS.items() for part in pair])[F.col("reason")]
    return files.join(counts, "file_path", "left").select(
        "file_path", "partner_code", reason.alias("reason"), "error_line", "lines",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("skipped", "refused", "applied")], F.coalesce("net", F.lit(0)).cast(MONEY).alias("net"))


def delivery_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts for all stored deliveries."""
    return file_receipts(read_table(spark, folder, "feed_files"), read_table(spark, folder, "partner_feeds"))


def write_delivery_receipts(spark: SparkSession, folder: str, out: str) -> None:
    """Write the receipts of each partner into a folder of its own below the new folder ``out``."""
    write_table(delivery_receipts(spark, folder).repartition("partner_code"), out, partition_by=["partner_code"])
