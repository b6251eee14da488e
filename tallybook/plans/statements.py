"""Monthly account statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallybook.functions.text import MONEY
from tallybook.operators.classify import ledger_rows
from tallybook.operators.ledger import Ledger
from tallybook.operators.pieces import large_clients
from tallybook.plans.reports import utc_day
from tallybook.sources.tables import read_feed, read_table


def monthly_statements(journal: DataFrame, arrivals: DataFrame) -> DataFrame:
    """One row per client and UTC month with activity, from a ledger's journal.

    A row counts in the month it was received (``arrivals``: ``seq``,
    ``received_at``), or in that of its own time stamp if the log does not have it.
    ``closing`` is ``opening`` plus deposits less withdrawals and charged-back funds.
    """
    rows = journal.filter(F.col("outcome") != "no_account").join(arrivals.select("seq", "received_at"), "seq", "left")
    rows = rows.withColumn("at", F.coalesce("received_at", "ts"))
    applied = F.col("outcome") == "applied"

    def total(kind: str, amount):
        return F.sum(F.when(applied & (F.col("type") == kind), amount).otherwise(0)).cast(MONEY)

    # Months of one client are few, so the windows below stay small.
    months = rows.groupBy("client", F.trunc(utc_day("at"), "month").alias("month")).agg(
        total("deposit", F.col("d_available")).alias("deposited"),
        total("withdraw", -F.col("d_available")).alias("withdrawn"),
        total("chargeback", -F.col("d_held")).alias("charged_back"),
        F.sum("d_held").alias("d_held"),
        F.max(applied & (F.col("type") == "chargeback")).alias("locks"),
    )
    so_far = Window.partitionBy("client").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    change = F.col("deposited") - F.col("withdrawn") - F.col("charged_back")
    closing = F.sum(change).over(so_far)
    return months.select(
        "client", "month", (closing - change).cast(MONEY).alias("opening"), "deposited", "withdrawn", "charged_back",
        closing.cast(MONEY).alias("closing"), F.sum("d_held").over(so_far).cast(MONEY).alias("held"),
        F.max("locks").over(so_far).alias("locked"),
    )


def monthly_account_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly statements of every account in the stored feed."""
    feed = read_feed(spark, folder)
    ledger = Ledger(ledger_rows(feed), large=large_clients(feed))
    return monthly_statements(ledger.journal, read_table(spark, folder, "feed_arrivals"))
