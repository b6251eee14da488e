"""Values of the ledger reports against the plain model, on a feed made up for the test."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from helpers import frame
from model import posted, settle
from test_pieces import made_up_feed

from tallybook.operators.classify import ledger_rows
from tallybook.operators.ledger import Ledger
from tallybook.plans import reports

DAY = dt.timedelta(days=1)


class Book:
    """The feed, what the model makes of it, and the accepted deposit of each id."""

    def __init__(self, spark):
        self.rows = made_up_feed(random.Random(21), 700, 9, 2)
        for r in self.rows:
            r["feed_id"], r["tx"] = 1 + r["seq"] % 3, r["tx"] % 25
            r["ts"] += DAY * (r["seq"] // 200)
            if r["type"] == "resolve" and r["seq"] % 2 == 0:
                r["type"] = "chargeback"
            if r["seq"] % 50 == 0:
                r["amount"] = "n/a"
            if r["seq"] % 61 == 0:
                r["type"] = "refund"
        self.outcomes, self.accounts = settle(self.rows)
        self.feed = frame(spark, self.rows)
        self.ledger = Ledger(ledger_rows(self.feed))
        self.deposits = {(r["client"], r["tx"]): r for r in self.rows if r["type"] == "deposit" and self.outcome(r) == "applied"}
        self.partners = spark.createDataFrame([(i, f"p{i}", i) for i in (1, 2, 3)], "feed_id long, partner_code string, rank int")

    def outcome(self, row):
        return self.outcomes[row["seq"]][0]

    def applied(self, *kinds):
        return [r for r in self.rows if r["type"] in kinds and self.outcome(r) == "applied"]

    def amount(self, row):
        deposit = self.deposits[row["client"], row["tx"]] if row["type"] not in ("deposit", "withdraw") else row
        return posted(deposit["type"], deposit["amount"])


@pytest.fixture(scope="module")
def book(spark):
    return Book(spark)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_matched_deposits_and_rows_after_opening(book):
    found = {r["seq"]: (r["deposit_seq"], r["deposit_amount"]) for r in reports.match_disputed_deposits(book.ledger).collect()}
    for r in book.rows:
        if r["type"] in ("dispute", "resolve", "chargeback") and book.outcome(r) not in ("no_account", "bad_amount"):
            deposit = book.deposits.get((r["client"], r["tx"]))
            known = deposit is not None and deposit["seq"] < r["seq"]
            assert found.pop(r["seq"]) == ((deposit["seq"], book.amount(r)) if known else (None, None))
    assert not found
    seqs = {r["seq"] for r in reports.drop_orphan_transactions(book.ledger).collect()}
    assert seqs == {s for s, (outcome, *_) in book.outcomes.items() if outcome not in ("no_account", "bad_amount", "unknown_type")}


def test_dispute_episodes_and_held_funds(book):
    want, held = [], defaultdict(list)
    for r in book.applied("dispute"):
        end = next((e for e in book.applied("dispute", "resolve", "chargeback")
                    if (e["client"], e["tx"]) == (r["client"], r["tx"]) and e["seq"] > r["seq"]), None)
        want.append((r["client"], r["tx"], r["seq"], end and end["seq"], end and end["type"], book.amount(r),
                     end and (end["ts"] - r["ts"]).total_seconds()))
        if end is None:
            held[book.deposits[r["client"], r["tx"]]["feed_id"]].append((r["client"], book.amount(r)))
    got = reports.dispute_episodes(book.ledger).select("client", "tx", "opened_seq", "closed_seq", "closed_by", "amount", "held_seconds")
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want)) and len(want) > 10
    funds = [(f, f"p{f}", len(d), len({c for c, _ in d}), sum(a for _, a in d)) for f, d in sorted(held.items())]
    assert rows_of(reports.held_funds_by_feed(book.ledger, book.partners)) == funds


def test_chargebacks_and_locked_accounts(book):
    losses = defaultdict(list)
    for r in book.applied("chargeback"):
        losses[book.deposits[r["client"], r["tx"]]["feed_id"]].append((r["client"], book.amount(r)))
    want = [(f, f"p{f}", len(d), len({c for c, _ in d}), sum(a for _, a in d)) for f, d in sorted(losses.items())]
    assert want and rows_of(reports.chargeback_losses(book.ledger, book.partners)) == want
    locked = []
    for client, account in book.accounts.items():
        if account[3]:
            own = [r for r in book.applied("chargeback") if r["client"] == client]
            refused = sum(r["client"] == client and book.outcome(r) == "locked" for r in book.rows)
            locked.append((client, own[0]["ts"].replace(tzinfo=None), *account[:3], sum(map(book.amount, own)), refused))
    assert locked and rows_of(reports.locked_account_report(book.ledger)) == sorted(locked)


def test_totals_by_day_and_feed(book):
    days = defaultdict(lambda: [0, Decimal(0), 0, Decimal(0), Decimal(0)])
    for r in book.rows:
        day = days[r["ts"].date()]
        if book.outcome(r) == "applied" and r["type"] in ("deposit", "withdraw"):
            at = 0 if r["type"] == "deposit" else 2
            day[at], day[at + 1] = day[at] + 1, day[at + 1] + book.amount(r)
        elif book.outcome(r) == "applied" and r["type"] == "chargeback":
            day[4] += book.amount(r)
    outcomes = reports.transaction_outcomes(book.feed, book.ledger)
    assert rows_of(reports.daily_flow_totals(outcomes)) == sorted((d, *v) for d, v in days.items())
    quality, latest = defaultdict(Counter), {}
    for r in book.rows:
        count = quality[r["feed_id"], r["ts"].date()]
        count.update(["rows", book.outcome(r)] + ["late"] * (r["ts"] < latest.get(r["feed_id"], r["ts"])))
        latest[r["feed_id"]] = max(r["ts"], latest.get(r["feed_id"], r["ts"]))
    want = sorted((*key, *(c[n] for n in ("rows", "bad_amount", "unknown_type", "no_account", "late"))) for key, c in quality.items())
    assert rows_of(reports.feed_quality_report(book.feed, outcomes)) == want


def test_accounts_compared(spark, book):
    accounts = sorted((c, *a) for c, a in book.accounts.items())
    top = sorted(accounts, key=lambda a: (-a[3], a[0]))[:4]
    assert [(r["client"], r["total"]) for r in sorted(reports.top_clients_by_total(book.ledger.accounts, 4).collect())] == [(a[0], a[3]) for a in top]
    assert rows_of(reports.negative_balance_accounts(book.ledger.accounts)) == [a for a in accounts if a[1] < 0]
    _, held = settle(book.rows, DAY)
    changed = {c for c in book.accounts if book.accounts[c] != held.get(c)}
    found = reports.hold_sensitivity(book.ledger.accounts, Ledger(ledger_rows(book.feed), hold=DAY).accounts)
    assert {r["client"] for r in found.collect()} == changed
    stored = [accounts[0], (accounts[1][0], accounts[1][1] + 1, accounts[1][2], accounts[1][3] + 1, accounts[1][4]), (999, *accounts[2][1:])]
    stored = spark.createDataFrame(stored, book.ledger.accounts.schema)
    status = {r["client"]: (r["status"], r["d_total"]) for r in reports.reconcile_account_book(book.ledger.accounts, stored).collect()}
    assert status == {a[0]: ("only_feed", None) for a in accounts} | {
        accounts[0][0]: ("match", Decimal(0)), accounts[1][0]: ("differs", Decimal(-1)), 999: ("only_book", None)}
    for row in reports.approx_amount_quantiles(book.ledger).collect():
        amounts = sorted(map(book.amount, book.applied(row["type"])))
        assert row["p50"] == amounts[-(-len(amounts) // 2) - 1] and amounts[-1] >= row["p99"] >= row["p90"] >= row["p50"]
