"""The Spark ledger against the sequential model on the stored feeds, row by row."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from model import settle

from tallybook.operators.classify import ledger_rows
from tallybook.operators.ledger import Ledger
from tallybook.plans import reports
from tallybook.sources.tables import read_feed

HOLDS = {"zero": 0, "day": dt.timedelta(days=1), "end": "end"}


def _model_rows(path):
    t = pq.read_table(path, columns=["seq", "ts", "type", "client", "tx", "amount"]).to_pylist()
    return t


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("hold", ["zero", "day", "end"])
def test_outcomes_and_accounts_match_model(spark, data_dir, folder, hold):
    path = os.path.join(data_dir, folder)
    want_out, want_acc = settle(_model_rows(os.path.join(path, "ledger_feed.parquet")), HOLDS[hold])
    raw = read_feed(spark, path)
    ledger = Ledger(ledger_rows(raw), hold=HOLDS[hold])
    got_acc = {
        r["client"]: (r["available"], r["held"], r["total"], r["locked"]) for r in ledger.accounts.collect()
    }
    assert got_acc == want_acc
    got_out = {
        r["seq"]: (r["outcome"], r["d_available"], r["d_held"])
        for r in reports.transaction_outcomes(raw, ledger).collect()
    }
    assert len(got_out) == len(want_out)
    diff = [(s, got_out.get(s), w) for s, w in want_out.items() if got_out.get(s) != w]
    assert not diff, diff[:5]
