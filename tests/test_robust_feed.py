"""Feeds that grow during a session, very long amounts and other time zones."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from helpers import RAW_SCHEMA, frame, parse_rows
from tallybook.operators.classify import ledger_rows, rejected_rows
from tallybook.operators.ledger import Ledger
from tallybook.plans import jobs, reports


def test_new_files_count_in_the_same_session(spark, tmp_path):
    feed = tmp_path / "ledger_feed.parquet"
    frame(spark, parse_rows("deposit,1,1,10")).write.parquet(str(feed))
    assert [r["available"] for r in jobs.account_balances(spark, str(tmp_path)).collect()] == [10]
    more = frame(spark, [r | {"seq": r["seq"] + 10} for r in parse_rows("deposit,1,2,5; deposit,2,1,7")]).toArrow()
    pq.write_table(more, feed / "part-later.parquet")  # as another process would
    got = {r["client"]: r["available"] for r in jobs.account_balances(spark, str(tmp_path)).collect()}
    assert got == {1: 15, 2: 7}
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 0


def test_amounts_up_to_the_money_type(spark):
    long, longer = "1" * 34, "1" * 36
    raw = frame(spark, parse_rows(f"deposit,1,1,{long}; withdraw,1,2,{long}.00005; withdraw,1,3,{long[:-1]}.00015; deposit,1,4,{longer}; deposit,1,5,000{long[:3]}"))
    rows = {r["seq"]: (r["outcome"], str(r["posted"])) for r in Ledger(ledger_rows(raw)).journal.collect()}
    assert rows == {
        1: ("applied", f"{long}.0000"), 2: ("applied", f"{long}.0000"),
        3: ("insufficient_funds", f"{long[:-1]}.0002"), 5: ("applied", "111.0000"),
    }
    assert [(r["seq"], r["reason"]) for r in rejected_rows(raw).collect()] == [(4, "bad_amount")]


def test_days_are_utc_in_any_session_zone(spark):
    rows = [(1, 1, "deposit", 1, 1, "5", "2026-03-02 00:00:00"), (2, 1, "deposit", 1, 2, "5", "2026-03-01 23:59:59.999999")]
    raw = spark.createDataFrame(rows, "seq long, feed_id long, type string, client long, tx long, amount string, at string")
    raw = raw.withColumn("ts", F.to_utc_timestamp(F.col("at").cast("timestamp"), "UTC")).select(RAW_SCHEMA.names)
    raw = spark.createDataFrame(raw.collect(), raw.schema)
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        days = sorted(str(r["day"]) for r in reports.approx_active_clients_daily(raw).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert days == ["2026-03-01", "2026-03-02"]
