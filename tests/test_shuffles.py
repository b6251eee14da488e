"""Feed rows are shuffled once, however many rules and replays look at them. The rows are made up for the test."""

import contextlib
import io
import random

from helpers import dec, frame
from test_pieces import made_up_feed

from tallybook.operators.classify import ledger_rows
from tallybook.operators.ledger import Ledger
from tallybook.plans.reports import ledger_invariant_violations, running_balances


def row_shuffles(df, column="tx"):
    """Shuffles in the plan of ``df`` whose rows have ``column``."""
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("formatted")
    details = text.getvalue().split("\n\n")
    return sum(") Exchange" in d.splitlines()[0] and f"{column}#" in d for d in details if d.strip())


def test_the_invariant_check_settles_once(spark):
    ledger = Ledger(ledger_rows(frame(spark, made_up_feed(random.Random(5), 200, 4, 2))))
    violations = ledger_invariant_violations(ledger)
    assert violations.isEmpty()
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        violations.explain()
    assert "MapInArrow" not in text.getvalue()  # the ordered scan is not part of the plan again


def test_stored_accounts_and_ids_take_the_same_shuffle(spark):
    feed = frame(spark, made_up_feed(random.Random(6), 200, 4, 2))
    accounts = spark.createDataFrame([(1, dec(3), dec(0), False)], "client long, available decimal(38,4), held decimal(38,4), locked boolean")
    ids = spark.createDataFrame([(1, 1, 1, dec(3), 1, False, None, None)], "client long, tx long, deposit_seq long, deposit_amount decimal(38,4), "
                                "deposit_feed long, disputed boolean, withdrawal_seq long, withdrawal_amount decimal(38,4)")
    assert row_shuffles(Ledger(ledger_rows(feed), accounts=accounts, ids=ids).accounts) == 1


def test_running_balances_take_the_same_shuffle(spark):
    ledger = Ledger(ledger_rows(frame(spark, made_up_feed(random.Random(7), 200, 4, 2))))
    assert row_shuffles(running_balances(ledger), "seq") == 1
