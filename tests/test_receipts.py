"""Receipts for delivered files. The files are made up for the test."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from helpers import T0
from pyspark.sql import functions as F

from tallybook.plans import jobs
from tallybook.plans.receipts import delivery_receipts, file_receipts, write_delivery_receipts

HEADER = "type,client,tx,amount"
FILES = {  # path: feed, lines, receipt without its path
    "second": (1, [HEADER, "withdraw,1,2,15", "deposit,1,1,7", "deposit,1,3,x", "refund,1,4,1"], ("one", None, None, 4, 2, 1, 1, Decimal(-15))),
    "first": (2, [HEADER, "deposit,1,1,20", "dispute,9,1,"], ("two", None, None, 2, 0, 1, 1, Decimal(20))),
    "bad-header": (1, ["type,client,tx", "deposit,1,1", "deposit,x,1,1"], ("one", "header", 1, 2, 0, 0, 0, Decimal(0))),
    "bad-fields": (1, [HEADER, "deposit,x,1,1", "deposit,1,1,1", "deposit,1,1", ""], ("one", "fields", 4, 4, 0, 0, 0, Decimal(0))),
    "bad-key": (1, [HEADER, "deposit,1,1,1", "deposit,1,-1,1", "deposit,70000,1,1"], ("one", "key", 3, 3, 0, 0, 0, Decimal(0))),
    "header-only": (3, [HEADER], (None, None, None, 0, 0, 0, 0, Decimal(0))),
}


def test_receipt_of_each_kind_of_file(spark):
    lines = [(p, i + 1, line, feed, T0 + dt.timedelta(hours=h)) for h, (p, (feed, ls, _)) in enumerate(FILES.items()) for i, line in enumerate(ls)]
    lines = spark.createDataFrame(lines, "file_path string, line_no long, line string, feed_id long, delivered_at timestamp")
    partners = spark.createDataFrame([(1, "one", 2), (2, "two", 1)], "feed_id long, partner_code string, rank int")
    assert {r["file_path"]: tuple(r)[1:] for r in file_receipts(lines, partners).collect()} == {p: f[2] for p, f in FILES.items()}
    assert file_receipts(lines.limit(0), partners).isEmpty()


def test_receipts_add_up_and_are_written_apart(spark, data_dir):
    folder, out = os.path.join(data_dir, "sf0.001"), os.path.join(tempfile.mkdtemp(prefix="tallybook-receipts-"), "out")
    receipts = delivery_receipts(spark, folder).persist()
    assert receipts.where("reason is null and lines <> skipped + refused + applied").isEmpty()
    assert receipts.agg(F.sum("net")).first() == jobs.multi_feed_settlement(spark, folder).agg(F.sum("total")).first()
    write_delivery_receipts(spark, folder, out)
    partners = {r[0] for r in receipts.select("partner_code").distinct().collect()}
    assert {name.removeprefix("partner_code=") for name in os.listdir(out) if "=" in name} == partners
    assert spark.read.parquet(out).count() == receipts.count()
    receipts.unpersist()
