"""The shared-out funds check of large clients against the plain model."""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from helpers import T0, frame
from model import settle

from tallybook.operators.classify import ledger_rows
from tallybook.operators.ledger import Ledger
from tallybook.operators.pieces import large_clients
from tallybook.plans import jobs
from tallybook.plans.reports import apply_withdrawals, running_balances


def made_up_feed(rng, rows, clients, funds):
    """Random rows of few ids, so that withdrawals repeat; ``funds`` sets how full accounts are."""
    kinds = ["deposit"] * 4 + ["withdraw"] * 8 + ["dispute", "dispute", "resolve", "resolve"]
    out = []
    for seq in range(1, rows + 1):
        kind = rng.choice(kinds)
        amount = f"{rng.randrange(0, 400 * (funds if kind == 'deposit' else 1)) / 100:.2f}" if kind in ("deposit", "withdraw") else None
        late = dt.timedelta(minutes=rng.choice([0, 0, 0, -300]))
        out.append({"seq": seq, "feed_id": 1, "ts": T0 + dt.timedelta(minutes=seq) + late, "type": kind,
                    "client": rng.randrange(clients), "tx": rng.randrange(rows // 3), "amount": amount})
    return out


@pytest.mark.parametrize("funds,hold", [(1, 0), (20, 0), (3, dt.timedelta(minutes=40)), (2, "end")])
def test_pieces_do_not_show(spark, funds, hold):
    rows = made_up_feed(random.Random(funds), 600, 3, funds)
    feed = frame(spark, rows)
    large = large_clients(feed, hold, pieces=6, least=1)
    assert sorted(large.clients) == [0, 1, 2] and len(large.cuts) >= 4
    ledger = Ledger(ledger_rows(feed), hold=hold, large=large)
    outcomes, accounts = settle(rows, hold)
    assert {r["seq"]: (r["outcome"], r["d_available"], r["d_held"]) for r in ledger.journal.collect()} == outcomes
    assert {r["client"]: (r["available"], r["held"], r["total"], r["locked"]) for r in ledger.accounts.collect()} == accounts
    whole = Ledger(ledger_rows(feed), hold=hold).withdrawals
    columns = ["seq", "outcome", "avail_before", "avail_after", "ref_seq", "ref_amount"]
    assert sorted(map(tuple, ledger.withdrawals.select(columns).collect())) == sorted(map(tuple, whole.select(columns).collect()))


def test_stored_feed_in_pieces(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    large = large_clients(jobs.read_feed(spark, folder), least=1)
    assert 4242 in large.clients and len(large.cuts) > 10
    cut, whole = jobs.ledger_feed_chunked_scan(spark, folder), apply_withdrawals(Ledger(ledger_rows(jobs.read_feed(spark, folder))))
    assert cut.exceptAll(whole).isEmpty() and whole.exceptAll(cut).isEmpty()


def test_small_clients_are_left_whole(spark):
    assert large_clients(frame(spark, made_up_feed(random.Random(1), 50, 2, 1))) is None


def test_money_beyond_28_digits(spark):
    big = "9" * 33  # as much as the money type holds
    rows = [{"seq": i + 1, "feed_id": 1, "ts": T0, "type": t, "client": 1, "tx": i, "amount": a}
            for i, (t, a) in enumerate([("deposit", big), ("withdraw", "0.0001"), ("withdraw", big), ("withdraw", "9" * 32)])]
    got = Ledger(ledger_rows(frame(spark, rows)), large=large_clients(frame(spark, rows), least=1)).accounts.first()
    assert got["available"] == Decimal("8" + "9" * 32 + ".9999")


def test_running_balances_with_and_without_large_clients(spark):
    feed = frame(spark, made_up_feed(random.Random(8), 400, 4, 2))
    large = large_clients(feed, pieces=4, least=50)
    assert large is not None
    got, want = ({tuple(r) for r in running_balances(Ledger(ledger_rows(feed), large=some)).collect()} for some in (large, None))
    assert got == want and len(got) > 100
