"""The stored account table: merging fresh balances into it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOOK_COLUMNS = ["client", "available", "held", "total", "locked", "as_of"]


def merge_account_book(book: DataFrame, fresh: DataFrame, as_of: Column) -> DataFrame:
    """Upsert: clients in ``fresh`` take its balances stamped ``as_of``; the rest keep their row.

    Running the merge again with the same input gives the same balances.
    """
    new = fresh.select(
        "client", "available", "held", "total", "locked", as_of.cast("timestamp").alias("as_of")
    )
    kept = book.select(*BOOK_COLUMNS).join(fresh.select("client"), "client", "left_anti")
    return new.unionByName(kept)
