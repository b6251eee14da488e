"""Partner files that were delivered more than once, and what their lines did again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.functions.text import MONEY
from tallybook.operators.classify import ledger_rows
from tallybook.operators.ledger import Ledger
from tallybook.sources import csv_feed
from tallybook.sources.tables import read_table


def fingerprints(lines: DataFrame) -> DataFrame:
    """``file_path``, ``lines`` (data lines) and a fingerprint of each file's lines in their order.

    Every line is hashed together with its number and the hashes are added up, so a
    file's lines are never gathered. Two independent 64-bit hashes make chance matches
    negligible.
    """
    def total(seed: int):
        return F.sum(F.xxhash64(F.lit(seed), "line_no", "line").cast("decimal(38,0)")).alias(f"hash_{seed}")

    return lines.groupBy("file_path").agg(F.count(F.when(F.col("line_no") > 1, 1)).alias("lines"), total(1), total(2))


def resent_files(lines: DataFrame, partner_feeds: DataFrame) -> DataFrame:
    """One row per file whose lines an earlier file had already, in the order in which feeds are merged.

    ``applied`` and ``net`` tell how many of its own lines took effect when all accepted files are
    replayed, and by how much they changed the clients' totals.
    """
    checked = csv_feed.check_files(lines).join(partner_feeds.select("feed_id", "rank"), "feed_id", "left")
    files = checked.join(fingerprints(lines), "file_path").where("lines > 0")
    place = F.struct("rank", "delivered_at", "file_path")
    same = ["lines", "hash_1", "hash_2"]
    first = files.groupBy(*same).agg(F.min(place).getField("file_path").alias("original_path"), F.count("*").alias("copies")).where("copies > 1")
    resent = files.join(first, same).where("file_path <> original_path")

    merged = csv_feed.union_partner_feeds(lines, partner_feeds)
    effects = Ledger(ledger_rows(csv_feed.as_feed(merged))).journal.where("outcome = 'applied'").select(
        F.col("seq").alias("ord"), (F.col("d_available") + F.col("d_held")).alias("change"))
    own = merged.join(resent.select("file_path"), "file_path", "left_semi").select("file_path", "ord").join(effects, "ord").groupBy("file_path").agg(
        F.count("*").alias("applied"), F.sum("change").alias("net"))
    return resent.join(own, "file_path", "left").select(
        "file_path", "original_path", "lines", "accepted", F.coalesce("applied", F.lit(0)).alias("applied"),
        F.coalesce("net", F.lit(0)).cast(MONEY).alias("net"))


def resent_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Resent files among all stored deliveries."""
    return resent_files(read_table(spark, folder, "feed_files"), read_table(spark, folder, "partner_feeds"))
