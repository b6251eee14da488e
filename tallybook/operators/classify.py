"""Row-local validation and classification of feed rows.

These operators look at one row at a time, so they never shuffle: Catalyst
fuses them into the scan's whole-stage code and pushes the projection down to
the Parquet reader. The ledger applies them before any exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.text import (
    amount_is_valid,
    normalise_type,
    parse_amount,
    posted_from_parts,
    type_is_valid,
    with_amount_parts,
)

# Accepted spelling variants that a caller may opt into.
WITHDRAWAL_ALIAS = {"withdrawal": "withdraw"}


def _ensure(df: DataFrame, name: str, dtype: str) -> DataFrame:
    return df if name in df.columns else df.withColumn(name, F.lit(None).cast(dtype))


def annotate(raw: DataFrame, type_aliases: dict[str, str] | None = None) -> DataFrame:
    """Add ``kind`` (trimmed type), ``amount_ok`` and ``reason`` to raw feed rows.

    ``reason`` is null for a row the ledger keeps, ``bad_amount`` when the amount
    text does not parse (whatever the type) and ``unknown_type`` otherwise.
    """
    df = _ensure(_ensure(raw, "feed_id", "bigint"), "ts", "timestamp")
    kind = normalise_type(F.col("type"), type_aliases)
    amount_ok = amount_is_valid(F.col("amount"))
    return (
        df.withColumn("kind", kind)
        .withColumn("amount_ok", amount_ok)
        .withColumn(
            "reason",
            F.when(~F.col("amount_ok"), F.lit("bad_amount"))
            .when(~type_is_valid(F.col("kind")), F.lit("unknown_type")),
        )
    )


def parse_amounts(raw: DataFrame) -> DataFrame:
    """Every row's amount as an exact decimal(38,10); null marks unparsable text."""
    ok = amount_is_valid(F.col("amount"))
    return raw.select(
        "seq",
        ok.alias("parsed"),
        F.when(ok, parse_amount(F.col("amount"))).alias("amount"),
    )


def ledger_rows(
    raw: DataFrame, type_aliases: dict[str, str] | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Valid rows with the columns the ledger needs and their posted amount.

    ``posted`` is the amount as booked: deposits cut toward zero at 4 places,
    withdrawals rounded half to even; null for the control kinds, whose own
    amount the ledger ignores. Columns named in ``keep`` are passed through.
    """
    df = with_amount_parts(annotate(raw, type_aliases).filter(F.col("reason").isNull()))
    posted = posted_from_parts(F.col("kind"))
    return df.select(
        "seq",
        "ts",
        "feed_id",
        "client",
        "tx",
        F.col("kind").alias("type"),
        F.col("amount").alias("amount_text"),
        posted.alias("posted"),
        *keep,
    )


def classify_transactions(raw: DataFrame, type_aliases: dict[str, str] | None = None) -> DataFrame:
    """Rows with a parsable amount and a known kind, with trimmed type and exact amount."""
    df = annotate(raw, type_aliases).filter(F.col("reason").isNull())
    return df.select(
        "seq",
        "ts",
        "client",
        "tx",
        F.col("kind").alias("type"),
        parse_amount(F.col("amount")).alias("amount"),
    )


def rejected_rows(raw: DataFrame, type_aliases: dict[str, str] | None = None) -> DataFrame:
    """Quarantine: every row the ledger skips, unchanged, with the reason."""
    return (
        annotate(raw, type_aliases)
        .filter(F.col("reason").isNotNull())
        .select("seq", "client", "type", "amount", "reason")
    )


def truncate_deposit_amounts(raw: DataFrame) -> DataFrame:
    """Valid deposits with their amount cut toward zero at four places."""
    rows = ledger_rows(raw)
    return rows.filter(F.col("type") == "deposit").select("seq", F.col("posted").alias("amount"))


def round_withdrawal_amounts(raw: DataFrame) -> DataFrame:
    """Valid withdrawals with their amount rounded half to even at four places."""
    rows = ledger_rows(raw)
    return rows.filter(F.col("type") == "withdraw").select("seq", F.col("posted").alias("amount"))


def filter_positive_amounts(raw: DataFrame) -> DataFrame:
    """Valid deposits and withdrawals whose posted amount is strictly positive."""
    rows = ledger_rows(raw)
    return rows.filter(F.col("type").isin("deposit", "withdraw") & (F.col("posted") > 0)).select(
        "seq", "client", "tx", "type", F.col("posted").alias("amount")
    )
