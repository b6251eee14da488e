"""Example cases for every ledger rule, checked for each withdrawal hold."""

from decimal import Decimal

import pytest
from helpers import dec, frame, parse_rows

from tallybook.operators.classify import WITHDRAWAL_ALIAS, ledger_rows
from tallybook.operators.ledger import Ledger

ANY = ("zero", "end")

CASES = [
    ("R1a", "deposit,1,1,1000.0000; withdraw,1,2,1000.0000; dispute,1,1,", ("end",), (0, 1000, 1000, False)),
    ("R1b", "deposit,1,1,1000.0000; withdraw,1,2,1000.0000; dispute,1,1,", ("zero",), (-1000, 1000, 0, False)),
    ("R2", "deposit,1,1,1000.0000; deposit,1,2,500.0000; deposit,1,3,250.0000; withdrawal,1,4,100.0000;"
           " dispute,1,1,; chargeback,1,1,", ANY, (750, 0, 750, True)),
    ("E1", "deposit,1,1,1.00019", ANY, ("1.0001", 0, "1.0001", False)),
    ("E2", "deposit,1,1,10; withdraw,1,2,1.00015; withdraw,1,3,1.00025", ANY, ("7.9996", 0, "7.9996", False)),
    ("E3", "deposit,1,1,10; withdraw,1,2,1.000250000000000000000001", ANY, ("8.9997", 0, "8.9997", False)),
    ("E4", "deposit,1,1,-5; deposit,1,2,", ANY, (0, 0, 0, False)),
    ("E5", "deposit,1,1,0.00009; deposit,1,1,5; deposit,1,1,7", ANY, (5, 0, 5, False)),
    ("E6", "withdraw,1,1,5; dispute,1,1,", ANY, None),
    ("E7", "deposit,1,1,10; withdraw,1,2,8; withdraw,1,3,5; withdraw,1,4,2", ANY, (0, 0, 0, False)),
    ("E8", "deposit,1,1,5; withdraw,1,2,8; deposit,1,3,20; withdraw,1,2,9; withdraw,1,2,1", ("zero",),
     (16, 0, 16, False)),
    ("E9", "deposit,1,1,10; withdraw,1,1,4", ANY, (6, 0, 6, False)),
    ("E10", "deposit,1,1,10; withdraw,1,2,4; dispute,1,2,", ANY, (6, 0, 6, False)),
    ("E11", "deposit,1,1,1; dispute,1,2,; deposit,1,2,10", ANY, (11, 0, 11, False)),
    ("E12", "deposit,1,1,10; dispute,1,1,; dispute,1,1,; resolve,1,1,; chargeback,1,1,", ANY, (10, 0, 10, False)),
    ("E13", "deposit,1,1,10; dispute,1,1,; resolve,1,1,; dispute,1,1,", ANY, (0, 10, 10, False)),
    ("E14", "deposit,1,1,10; deposit,1,2,5; dispute,1,1,; chargeback,1,1,; deposit,1,3,7; withdraw,1,4,1;"
            " dispute,1,3,", ANY, (5, 0, 5, True)),
    ("E15", "deposit,1,1,10; deposit,1,2,5; dispute,1,1,; chargeback,1,1,; dispute,1,2,", ANY, (0, 5, 5, True)),
    ("E16", "deposit,1,1,10; dispute,1,1,; chargeback,1,1,; dispute,1,1,; chargeback,1,1,", ANY,
     (-10, 0, -10, True)),
    ("E17", "deposit,1,1,10; dispute,1,1,n/a", ANY, (10, 0, 10, False)),
    ("E18", "deposit,1,1,10; dispute,1,1,3", ANY, (0, 10, 10, False)),
    ("E19", "deposit,1,1,10; dispute,2,1,", ANY, (10, 0, 10, False)),
    ("E20", "Deposit,1,1,10", ANY, None),
    ("E21a", "withdraw,1,1,4; deposit,1,2,10", ("zero",), (10, 0, 10, False)),
    ("E21b", "withdraw,1,1,4; deposit,1,2,10", ("end",), (6, 0, 6, False)),
]

HOLDS = {"zero": 0, "end": "end"}


def _combined(spark):
    """All cases in one feed; case i's client c becomes client 100 * i + c."""
    rows = []
    for i, (_, text, _, _) in enumerate(CASES):
        for r in parse_rows(text):
            rows.append({**r, "seq": len(rows) + 1, "client": 100 * i + r["client"]})
    return frame(spark, rows)


@pytest.mark.parametrize("hold", ["zero", "end"])
def test_cases(spark, hold):
    raw = _combined(spark)
    acc = {r["client"]: r for r in Ledger(ledger_rows(raw), hold=HOLDS[hold]).accounts.collect()}
    for i, (name, _, holds, expected) in enumerate(CASES):
        if hold not in holds:
            continue
        client = 100 * i + 1
        if expected is None:
            assert client not in acc, name
            continue
        a = acc[client]
        got = (a["available"], a["held"], a["total"], a["locked"])
        want = (dec(expected[0]), dec(expected[1]), dec(expected[2]), expected[3])
        assert got == want, name


def test_withdrawal_alias_is_opt_in(spark):
    text = ("deposit,1,1,1000.0000; deposit,1,2,500.0000; deposit,1,3,250.0000; withdrawal,1,4,100.0000;"
            " dispute,1,1,; chargeback,1,1,")
    raw = frame(spark, parse_rows(text))
    acc = Ledger(ledger_rows(raw, WITHDRAWAL_ALIAS), hold=0).accounts.collect()
    assert (acc[0]["available"], acc[0]["locked"]) == (Decimal("650.0000"), True)


def test_hold_day_lets_dispute_overtake(spark):
    raw = frame(spark, parse_rows("deposit,1,1,1000; withdraw,1,2,1000; dispute,1,1,"))
    import datetime as dt

    acc = Ledger(ledger_rows(raw), hold=dt.timedelta(days=1)).accounts.collect()
    assert (acc[0]["available"], acc[0]["held"]) == (Decimal("0.0000"), Decimal("1000.0000"))
