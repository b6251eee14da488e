"""Jobs that persist their results."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tallybook.plans import jobs


def test_snapshots_written_by_day(spark, data_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="tallybook-snap-"), "snapshots")
    jobs.write_daily_balance_snapshots(spark, os.path.join(data_dir, "sf0.001"), out)
    assert any(name.startswith("day=") for name in os.listdir(out))


def test_files_with_bad_keys_fail_with_a_whole_report(spark, data_dir):
    folder, report = os.path.join(data_dir, "sf0.01"), os.path.join(tempfile.mkdtemp(prefix="tallybook-keys-"), "keys")
    scanned = jobs.ingest_delivered_files(spark, folder, report)
    keys = spark.read.parquet(report)
    assert keys.exceptAll(jobs.enforce_keys_narrow(spark, folder)).isEmpty() and keys.count() == jobs.enforce_keys_narrow(spark, folder).count() > 0
    assert scanned.join(keys, "file_path", "left_semi").isEmpty() and not scanned.isEmpty()


def test_merged_accounts_and_rejections_are_written(spark, data_dir):
    folder, out = os.path.join(data_dir, "sf0.01"), os.path.join(tempfile.mkdtemp(prefix="tallybook-merged-"), "out")
    jobs.settle_merged_files(spark, folder, out)
    assert spark.read.parquet(f"{out}/accounts").exceptAll(jobs.multi_feed_settlement(spark, folder)).isEmpty()
    assert spark.read.parquet(f"{out}/rejected").filter(F.col("reason").isNull()).isEmpty()
