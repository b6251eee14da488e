"""Spark operators against their DuckDB reference statements on sf0.01 and odd."""

import math
import os

import duckdb
import pytest

from tallybook.operators.reference_sql import REFERENCE_SQL
from tallybook.plans import jobs

TABLES = ["ledger_feed", "feed_files", "partner_feeds", "account_book"]


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference(spark, data_dir, folder, name):
    path = os.path.join(data_dir, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(path, t)}.parquet')")
    got_df = getattr(jobs, name)(spark, path)
    cols = got_df.columns
    want = con.execute(f"SELECT {', '.join(cols)} FROM ({REFERENCE_SQL[name]})").fetchall()
    got = [tuple(r) for r in got_df.collect()]
    assert len(got) == len(want)
    assert _rows(got) == _rows(want)
