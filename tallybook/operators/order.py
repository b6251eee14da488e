"""Per-client order of application.

The ledger applies each client's rows in a fixed order. With no hold the order
is arrival (``seq``). A withdrawal hold lets rows received while a withdrawal
waits overtake it, which is how a dispute can beat a withdrawal that would
otherwise have emptied the account.

The order is carried as one comparable struct column ``ok = (k1, k2, seq)`` so
that windows, ``min`` / ``min_by`` aggregates and comparisons all agree on it
without re-deriving the rule.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOLD_END = "end"
ONE_DAY = dt.timedelta(days=1)


def hold_micros(hold) -> int | None:
    """Normalise a hold to microseconds; 0/None means none, ``"end"`` is returned as None."""
    if hold in (None, 0):
        return 0
    if hold == HOLD_END:
        return None
    if isinstance(hold, dt.timedelta):
        micros = int(hold / dt.timedelta(microseconds=1))
    else:
        micros = int(float(hold) * 1_000_000)
    if micros < 0:
        raise ValueError("a withdrawal hold cannot be negative")
    return micros


def order_key(hold=0) -> Column:
    """The sort key of a row under the given withdrawal hold.

    * ``0``: ``(0, 0, seq)`` -- strict arrival order.
    * a duration ``h``: withdrawals ``(ts + h, 0, seq)``, others ``(ts, 1, seq)``; on
      equal times a released withdrawal goes before a row received then.
    * ``"end"``: ``(is_withdrawal, 0, seq)`` -- withdrawals after all other rows.
    """
    is_w = F.col("type") == "withdraw"
    micros = hold_micros(hold)
    if micros is None:
        k1 = F.when(is_w, F.lit(1)).otherwise(F.lit(0)).cast("bigint")
        k2 = F.lit(0)
    elif micros == 0:
        k1 = F.lit(0).cast("bigint")
        k2 = F.lit(0)
    else:
        t = F.unix_micros(F.col("ts").cast("timestamp"))
        k1 = F.when(is_w, t + F.lit(micros)).otherwise(t)
        k2 = F.when(is_w, F.lit(0)).otherwise(F.lit(1))
    return F.struct(k1.alias("k1"), k2.cast("int").alias("k2"), F.col("seq").alias("seq"))


def with_order(rows: DataFrame, hold=0) -> DataFrame:
    return rows.withColumn("ok", order_key(hold))


def hold_withdrawals(rows: DataFrame, hold=ONE_DAY, rows_per_bucket: int | None = None) -> DataFrame:
    """Number each client's valid rows 1..n in the order they apply under ``hold``.

    The numbering is a running count in two levels (per bucket of the order's
    leading key, then a prefix over buckets), so a very active client is spread
    over many tasks instead of one window.
    """
    from tallybook.operators.prefix import running_totals, seq_buckets

    o = with_order(rows, hold).select(
        "seq", "client", F.col("ok.k1").alias("k1"), F.col("ok.k2").alias("k2"), F.lit(1).cast("bigint").alias("one")
    )
    lead = "k1" if hold_micros(hold) else "seq"
    kwargs = {} if rows_per_bucket is None else {"rows_per_bucket": rows_per_bucket}
    bucket = seq_buckets(o, lead, **kwargs)
    if hold_micros(hold) is None and bucket is not None:
        bucket = F.col("k1") * F.lit(1 << 32) + bucket
    r = running_totals(o, ["client"], ["k1", "k2", "seq"], bucket, sums=["one"])
    return r.select("seq", "client", F.col("run_one").alias("pos"))
