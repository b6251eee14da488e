"""Two-level running totals equal a plain window over the whole key."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallybook.operators.prefix import running_totals, seq_buckets


def test_two_level_running_totals(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice([1, 1, 1, 2, 3]), s, rnd.randint(-50, 50), rnd.randint(0, 1000)) for s in range(3000)]
    df = spark.createDataFrame(rows, "k long, seq long, v long, m long")
    got = running_totals(df, ["k"], "seq", seq_buckets(df, "seq", rows_per_bucket=97), sums=["v"], maxes=["m"])
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("seq", F.sum("v").over(w).alias("s"), F.max("m").over(w).alias("mx"))
    a = {r["seq"]: (r["run_v"], r["runmax_m"]) for r in got.collect()}
    b = {r["seq"]: (r["s"], r["mx"]) for r in want.collect()}
    assert a == b
    prior = running_totals(df, ["k"], "seq", seq_buckets(df, "seq", rows_per_bucket=97), maxes=["m"], inclusive=False)
    wp = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want_p = {r["seq"]: r["mx"] for r in df.select("seq", F.max("m").over(wp).alias("mx")).collect()}
    assert {r["seq"]: r["runmax_m"] for r in prior.collect()} == want_p
