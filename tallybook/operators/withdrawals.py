"""Ordered acceptance of withdrawals.

Whether a withdrawal is paid depends on every withdrawal the client had paid
before it: with 10 available, withdrawals of 8, 5 and 2 pay the first and the
third. No prefix sum or window can express that, so this is the one ledger rule
that runs as a sequential scan.

The scan is kept small and streaming:

* its input is only the rows that move ``available`` (applied deposits,
  disputes and resolves, already decided by the window logic) plus the
  withdrawals still to decide; everything else was settled before;
* rows are hash-partitioned by book and sorted inside each partition, then
  consumed batch by batch through Arrow, carrying only the current book's
  balance and the ids of withdrawals that occur more than once in it. A book's
  rows are never gathered into one collection.

Very large clients are cut into several books first; see
:mod:`tallybook.operators.pieces`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from decimal import Decimal, getcontext
from itertools import repeat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PASSED = ["client", "sub", "seq", "tx", "ts", "feed_id", "k1", "k2", "delta", "repeated", "known_seq"]
SCAN_SCHEMA = (
    "client long, sub long, seq long, tx long, ts timestamp, feed_id long, k1 long, k2 int, delta decimal(38,4), repeated boolean, known_seq long, "
    "outcome string, avail_before decimal(38,4), avail_after decimal(38,4), ref_seq long, ref_amount decimal(38,4)"
)
EVENT_COLUMNS = [
    "client", "sub", "ok", "seq", "tx", "ts", "feed_id", "is_withdrawal", "delta", "repeated", "preset", "known_seq", "known_amount",
]
_ZERO = Decimal(0)
_NOTHING = (None,) * 5


def _values(column) -> Iterable:
    """The values of an Arrow column as Python objects, converted as a whole where that is exact."""
    if column.null_count == len(column):
        return repeat(None, len(column))
    if column.null_count and column.type == "int64":
        return column.to_pylist()  # as a whole, it would pass through floating point
    return column.to_pandas().tolist()


DECIDED = ["outcome", "avail_before", "avail_after", "ref_seq", "ref_amount"]


def _scan(batches: Iterator, passed: list[str] = PASSED, others: bool = False, balances: bool = False) -> Iterator:
    """Decide withdrawals; ``others`` returns the other rows as well, with nulls for what is decided.

    With ``balances``, the other rows have the balance after them in ``avail_after``.
    """
    import pyarrow as pa

    getcontext().prec = 50  # the money type has 38 digits, more than the default of 28
    money = pa.decimal128(38, 4)
    book = None
    avail = _ZERO
    accepted: dict[int, tuple[int, Decimal]] = {}
    read = ("client", "sub", "is_withdrawal", "delta", "seq", "tx", "repeated", "preset", "known_seq", "known_amount")
    for batch in batches:
        decided = []
        for c, sub, is_w, delta, seq, tx, repeated, preset, known, known_amount in zip(*(_values(batch.column(n)) for n in read)):
            if (c, sub) != book:
                book, avail, accepted = (c, sub), _ZERO, {}
            if not is_w:
                avail += delta
                if others:
                    decided.append((None, None, avail, None, None) if balances else _NOTHING)
                continue
            before = avail
            ref = (None, None)
            if preset is not None:
                outcome = preset
            elif known is not None:
                outcome, ref = "duplicate", (known, known_amount)
            elif repeated and tx in accepted:
                outcome, ref = "duplicate", accepted[tx]
            elif delta <= 0:
                outcome = "non_positive"
            elif delta > avail:
                outcome = "insufficient_funds"
            else:
                outcome = "applied"
                avail -= delta
                if repeated:
                    accepted[tx] = (seq, delta)
            decided.append((outcome, before, avail, *ref))
        if decided:
            kept = (batch if others else batch.filter(batch.column("is_withdrawal"))).select(passed)
            new = [pa.array(values, kind) for values, kind in zip(zip(*decided), (pa.string(), money, money, pa.int64(), money))]
            yield pa.record_batch([*kept.columns, *new], [*passed, *DECIDED])


def decide_withdrawals(events: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Run the ordered scan.

    ``events`` has ``EVENT_COLUMNS``. A book is one ``(client, sub)``; ``sub`` separates
    independent replays of the same client (0 when there is one). ``delta`` is
    the change to ``available`` for a non-withdrawal row and the posted amount
    for a withdrawal; ``repeated`` marks withdrawal ids that occur more than once
    in the book (only those need remembering); ``preset`` is an outcome already
    decided (a locked account), for which the scan only reports the balance;
    ``known_seq`` and ``known_amount`` name the accepted withdrawal with the same id from
    before the book's first row, if there is one.

    Returns one row per withdrawal with its identifying columns, ``k1, k2`` of
    its order key, ``delta`` (its posted amount), ``outcome``, ``avail_before``,
    ``avail_after``, and for a duplicate the accepted row it repeats
    (``ref_seq``, ``ref_amount``).
    """
    df = events.select(*EVENT_COLUMNS)
    keys = ["client", "sub"]
    # By the plain keys, the optimizer could drop this shuffle in favour of an earlier
    # join's and then split that one's partitions, and with them a client's rows.
    together = F.xxhash64(*keys)
    df = df.repartition(num_partitions, together) if num_partitions else df.repartition(together)
    df = df.sortWithinPartitions(*keys, "ok")
    df = df.select(
        "client",
        "sub",
        "seq",
        "tx",
        "ts",
        "feed_id",
        F.col("ok.k1").alias("k1"),
        F.col("ok.k2").alias("k2"),
        "is_withdrawal",
        F.col("delta").cast("decimal(38,4)").alias("delta"),
        F.coalesce(F.col("repeated"), F.lit(False)).alias("repeated"),
        "preset",
        "known_seq",
        F.col("known_amount").cast("decimal(38,4)").alias("known_amount"),
    )
    return df.mapInArrow(_scan, SCAN_SCHEMA)


def decide_among_all(rows: DataFrame, along: tuple[str, ...] = ()) -> DataFrame:
    """Run the ordered scan over all rows of books that are each in one partition already.

    ``rows`` are those of a ledger in which only the rows with ``is_withdrawal`` wait for their
    outcome; a locked one has it and gets the balance. All rows come back. If columns are named in
    ``along``, they come along, and ``balance`` has the available funds after each row.
    """
    waits = F.col("is_withdrawal")
    money = "decimal(38,4)"
    ready = rows.sortWithinPartitions("client", "sub", "ok").select(
        "client", "sub", "seq", "tx", "ts", "feed_id", "type", F.col("ok.k1").alias("k1"), F.col("ok.k2").alias("k2"), "posted",
        F.when(~waits, F.col("outcome")).alias("known_outcome"), "d_available", "d_held", F.col("ref_seq").alias("refers_to"),
        F.col("ref_amount").alias("refers_amount"), "ref_feed", "is_withdrawal", "repeated", "known_seq", *along, "known_amount",
        F.when(waits, F.col("outcome")).alias("preset"), F.when(waits, F.col("posted")).otherwise(F.col("d_available")).cast(money).alias("delta"))
    passed = ready.columns[:-3]
    schema = StructType([ready.schema[c] for c in passed])
    for name, kind in zip(DECIDED, ("string", money, money, "long", money)):
        schema = schema.add(name, kind)
    scanned = ready.mapInArrow(lambda batches: _scan(batches, passed, others=True, balances=bool(along)), schema)
    after = F.when(waits, F.col("avail_after")).alias("avail_after") if along else "avail_after"
    return scanned.select(
        "client", "sub", "seq", "tx", "ts", "feed_id", "type", F.struct("k1", "k2", "seq").alias("ok"), "posted",
        F.coalesce("outcome", "known_outcome").alias("outcome"), "d_available", "d_held", F.coalesce("ref_seq", "refers_to").alias("ref_seq"),
        F.coalesce("ref_amount", "refers_amount").alias("ref_amount"), "ref_feed", "avail_before", after, "is_withdrawal", "repeated", "known_seq",
        *along, *([F.col("avail_after").alias("balance")] if along else []))
