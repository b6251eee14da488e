"""Reports over the settled sf0.01 feed agree with each other and with the model."""

import os

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from tallybook.operators.classify import ledger_rows
from tallybook.operators.ledger import Ledger
from tallybook.plans import reports
from tallybook.sources.tables import read_feed


@pytest.fixture(scope="module")
def ledger(spark, data_dir):
    return Ledger(ledger_rows(read_feed(spark, os.path.join(data_dir, "sf0.01"))), hold=0)


def test_running_balances_end_at_accounts(ledger):
    rb = reports.running_balances(ledger, rows_per_bucket=500)
    last = rb.groupBy("client").agg(F.max_by(F.struct("available", "held", "total", "locked"), "seq").alias("l"))
    got = {r["client"]: tuple(r["l"]) for r in last.collect()}
    want = {r["client"]: (r["available"], r["held"], r["total"], r["locked"]) for r in ledger.accounts.collect()}
    assert got == want


def test_invariants_hold(ledger):
    assert reports.ledger_invariant_violations(ledger, rows_per_bucket=500).count() == 0


def test_open_disputes_make_up_held(ledger):
    held = {r["client"]: r["h"] for r in reports.open_disputes(ledger).groupBy("client").agg(F.sum("amount").alias("h")).collect()}
    for r in ledger.accounts.collect():
        assert held.get(r["client"], 0) == r["held"]


def test_refusals_and_duplicates(ledger):
    assert reports.refused_withdrawals(ledger).filter(F.col("shortfall") <= 0).count() == 0
    dup = reports.duplicate_submissions(ledger)
    assert dup.filter(F.col("original_seq").isNull() | (F.col("original_seq") >= F.col("seq"))).count() == 0


def test_outcome_counts_cover_every_row(spark, data_dir, ledger):
    raw = read_feed(spark, os.path.join(data_dir, "sf0.01"))
    counts = reports.outcome_counts(reports.transaction_outcomes(raw, ledger))
    assert counts.agg(F.sum("rows")).first()[0] == raw.count()


def test_late_rows_match_a_direct_scan(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    rows = sorted(pq.read_table(os.path.join(path, "ledger_feed.parquet"), columns=["seq", "client", "ts"]).to_pylist(),
                  key=lambda r: r["seq"])
    latest, want = {}, set()
    for r in rows:
        m = latest.get(r["client"])
        if m is not None and r["ts"] < m:
            want.add(r["seq"])
        latest[r["client"]] = r["ts"] if m is None else max(m, r["ts"])
    got = {r["seq"] for r in reports.late_rows_report(read_feed(spark, path), rows_per_bucket=700).collect()}
    assert got == want
