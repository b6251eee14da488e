"""Monthly statements add up to the account balances."""

import os

from pyspark.sql import functions as F

from tallybook.plans import jobs
from tallybook.plans.statements import monthly_account_statements


def test_statements_add_up(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = monthly_account_statements(spark, folder).orderBy("client", "month").collect()
    last = {}
    for r in rows:
        before = last.get(r["client"])
        assert r["opening"] == (before["closing"] if before else 0)
        assert r["closing"] == r["opening"] + r["deposited"] - r["withdrawn"] - r["charged_back"]
        assert min(r["deposited"], r["withdrawn"], r["charged_back"]) >= 0 and r["month"].day == 1
        last[r["client"]] = r
    accounts = jobs.account_balances(spark, folder).collect()
    assert {(r["client"], r["total"], r["held"], r["locked"]) for r in accounts} == {
        (r["client"], r["closing"], r["held"], r["locked"]) for r in last.values()}
    paid = jobs.transaction_outcomes(spark, folder).where("outcome = 'applied'").agg(F.sum("d_available") + F.sum("d_held")).first()[0]
    assert paid == sum(r["closing"] for r in last.values())
