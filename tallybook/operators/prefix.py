"""Running aggregates over very long ordered groups, computed in two levels.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one
task. One merchant may hold a large share of the feed, so running totals are
computed in two levels instead:

1. cut each key's ordered rows into buckets of a bounded width along the order
   column and aggregate every ``(key, bucket)`` (map-side combined);
2. a prefix over the few bucket rows of each key gives each bucket's carry-in;
3. a window inside each ``(key, bucket)`` adds the running part.

Each task then holds at most one bucket of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 1 << 20
MOST_BUCKETS = 1000


def even_cuts(df: DataFrame, column: str, parts: int) -> list[int]:
    """Values that cut the rows of ``df`` into about ``parts`` equal parts along ``column``."""
    if parts < 2:
        return []
    shares = [i / parts for i in range(1, parts)]
    cuts = df.agg(F.percentile_approx(column, shares, 10_000)).first()[0]
    return sorted(set(cuts or []))


def bucket_of(value: Column, cuts: list[int]) -> Column:
    """How many of the ascending ``cuts`` are at or below ``value``, found by halving."""

    def among(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(value < cuts[middle], among(low, middle)).otherwise(among(middle + 1, high))

    return among(0, len(cuts)).cast("bigint")


def seq_buckets(df: DataFrame, order_col: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> Column | None:
    """A bucket column along ``order_col``, about ``rows_per_bucket`` rows of ``df`` wide.

    The cuts are quantiles of ``df``, so a few far-off values do not widen a bucket. The
    column may be used on any frame that has ``order_col``; size it on a cheap one. There
    are at most ``MOST_BUCKETS`` buckets. None if the rows fit into one.
    """
    parts = min(MOST_BUCKETS, -(-df.count() // rows_per_bucket))
    return bucket_of(F.col(order_col), even_cuts(df, order_col, parts)) if parts > 1 else None


def longest_group(df: DataFrame, keys: list[str]) -> int:
    """The number of rows of the most frequent keys."""
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def running_totals(
    df: DataFrame,
    keys: list[str],
    order: str | list[str],
    bucket: Column | None,
    sums: list[str] = (),
    maxes: list[str] = (),
    inclusive: bool = True,
) -> DataFrame:
    """Add ``run_<c>`` (running sum) and ``runmax_<c>`` (running max) per key.

    ``bucket`` must be non-decreasing along ``order`` within a key; None stands for a single
    bucket, which needs one window and reads ``df`` once instead of twice. With
    ``inclusive`` the current row counts; otherwise only strictly earlier rows do
    (and the result is null when there are none).
    """
    order_cols = [order] if isinstance(order, str) else list(order)
    if bucket is None:
        until = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
        return df.withColumns({f"run_{c}": F.sum(c).over(until).cast(df.schema[c].dataType) for c in sums}
                              | {f"runmax_{c}": F.max(c).over(until) for c in maxes})
    b = df.withColumn("_bucket", bucket)
    per_bucket = b.groupBy(*keys, "_bucket").agg(
        *[F.sum(c).alias(f"_bs_{c}") for c in sums],
        *[F.max(c).alias(f"_bm_{c}") for c in maxes],
    )
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(
        *keys,
        "_bucket",
        *[F.sum(f"_bs_{c}").over(before).alias(f"_cs_{c}") for c in sums],
        *[F.max(f"_bm_{c}").over(before).alias(f"_cm_{c}") for c in maxes],
    )
    joined = b.join(carry, [*keys, "_bucket"])
    end = Window.currentRow if inclusive else -1
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, end
    )
    out = joined
    for c in sums:
        local = F.sum(c).over(inside)
        if inclusive:
            total = F.coalesce(F.col(f"_cs_{c}"), F.lit(0)) + local
        else:
            total = F.when(
                F.col(f"_cs_{c}").isNull() & local.isNull(), F.lit(None)
            ).otherwise(F.coalesce(F.col(f"_cs_{c}"), F.lit(0)) + F.coalesce(local, F.lit(0)))
        out = out.withColumn(f"run_{c}", total.cast(df.schema[c].dataType))
    for c in maxes:
        local = F.max(c).over(inside)
        out = out.withColumn(f"runmax_{c}", F.greatest(F.col(f"_cm_{c}"), local))
    drop = ["_bucket"] + [f"_cs_{c}" for c in sums] + [f"_cm_{c}" for c in maxes]
    return out.drop(*drop)
