"""The funds check of very large clients, shared out over many tasks.

The scan of :mod:`tallybook.operators.withdrawals` takes a client's rows in order. A
client that holds a large share of the feed is cut into pieces along that order,
and all pieces are scanned at once, each from an assumed start: a balance, and the
withdrawal ids accepted before. Then the starts are computed from the decisions:

* a piece whose start was right is done;
* so is one whose balance was off by less than would change any of its decisions: its
  balances are shifted by the difference;
* the others are scanned again from the new start.

A client's first piece starts right. In every round, so does the first piece that was
wrong before. When no piece changes any more, the decisions are those of one long scan.
Accounts with ample funds take one or two rounds; the worst case, an account always
close to empty, takes as many as it has pieces.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.text import MONEY
from tallybook.operators.order import hold_micros
from tallybook.operators.prefix import bucket_of, even_cuts
from tallybook.operators.withdrawals import EVENT_COLUMNS, decide_withdrawals
from tallybook.session import stored

PIECES = 200  # of the whole feed; a client with more than one of them is cut
LEAST_ROWS = 1_000_000  # smaller clients are never cut
_BOOKS = 1024  # numbers of pieces in a book's number
_PIECE = ["client", "sub"]


class LargeClients(NamedTuple):
    clients: list[int]
    cuts: list[int]


def large_clients(feed: DataFrame, hold=0, pieces: int = PIECES, least: int = LEAST_ROWS) -> LargeClients | None:
    """The clients with more rows than a piece may have, and where to cut their rows.

    ``feed`` needs ``client``, ``seq`` and, with a hold, ``ts``. At most ``pieces`` clients can
    be that large.
    """
    rows = feed.count()
    limit = max(least, -(-rows // pieces))
    if rows <= limit:
        return None
    found = feed.groupBy("client").count().where(F.col("count") > limit).collect()
    if not found:
        return None
    clients = [r["client"] for r in found]
    place = F.unix_micros("ts") if hold_micros(hold) else F.col("seq")
    theirs = feed.where(F.col("client").isin(clients)).select(place.alias("place"))
    return LargeClients(clients, even_cuts(theirs, "place", -(-sum(r["count"] for r in found) // limit)))


def piece_of(cuts: list[int], hold) -> Column:
    """The piece of a row, which never falls along the order of application ``ok``."""
    if hold_micros(hold) is None:
        return F.col("ok.k1") * (len(cuts) + 1) + bucket_of(F.col("ok.seq"), cuts)
    return bucket_of(F.col("ok.k1") if hold_micros(hold) else F.col("ok.seq"), cuts)


def _own_book(df: DataFrame) -> DataFrame:
    """Split the number of a piece into the book's ``own`` number and its ``piece``."""
    return df.withColumns({"own": F.floor(F.col("sub") / _BOOKS).cast("bigint"), "piece": F.pmod("sub", F.lit(_BOOKS))})


def _starts(moves: DataFrame, paid: DataFrame | None) -> DataFrame:
    """``client``, ``sub`` and ``start``: the balance before each piece.

    ``moves`` has the sum of the other rows of each piece, ``paid`` that of its withdrawals.
    """
    if paid is not None:
        moves = moves.join(paid, _PIECE, "left").withColumn("moved", F.col("moved") - F.coalesce("paid", F.lit(0)))
    earlier = Window.partitionBy("client", "own").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("moved").over(earlier), F.lit(0)).cast(MONEY)
    return _own_book(moves).select(*_PIECE, start.alias("start"))


def _first_accepted(withdrawals: DataFrame) -> DataFrame:
    """The first of the given withdrawals with each id."""
    first = F.min(F.struct("sub", "seq", F.col("delta").alias("amount")))
    return _own_book(withdrawals).groupBy("client", "own", "tx").agg(first.alias("first")).select(
        "client", "own", "tx", F.col("first.sub").alias("in_sub"), F.col("first.seq").alias("by_seq"), F.col("first.amount").alias("by_amount"))


def _with_accepted(withdrawals: DataFrame, accepted: DataFrame) -> DataFrame:
    """Add ``by_seq`` and ``by_amount``: the withdrawal with the same id accepted in an earlier piece."""
    joined = _own_book(withdrawals).join(accepted, ["client", "own", "tx"], "left")
    earlier = F.col("in_sub") < F.col("sub")
    return joined.withColumns({c: F.when(earlier, F.col(c)) for c in ("by_seq", "by_amount")})


def _scanned(rows: DataFrame, starts: DataFrame, accepted: DataFrame) -> DataFrame:
    """Decide the withdrawals of the pieces in ``starts``, each from its start."""
    chosen = rows.join(starts.select(*_PIECE), _PIECE, "left_semi")
    repeated = _with_accepted(chosen.where("repeated"), accepted).drop("known_seq", "known_amount").withColumnsRenamed(
        {"by_seq": "known_seq", "by_amount": "known_amount"}).select(*EVENT_COLUMNS)
    given = {"client": F.col("client"), "sub": F.col("sub"), "is_withdrawal": F.lit(False), "repeated": F.lit(False), "delta": F.col("start")}
    opening = starts.select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in rows.schema])  # a null order key goes first
    decided = decide_withdrawals(chosen.where("not repeated").unionByName(repeated).unionByName(opening))
    return decided.join(starts, _PIECE)


def decide_in_pieces(events: DataFrame, large: LargeClients, hold=0) -> DataFrame:
    """As ``decide_withdrawals``, with the rows of ``large.clients`` cut into pieces."""
    cut = F.col("client").isin(large.clients)
    small = decide_withdrawals(events.where(~cut))
    rows = stored(events.where(cut).withColumn("sub", F.col("sub") * _BOOKS + piece_of(large.cuts, hold)).select(*EVENT_COLUMNS), "large-clients")
    moved = F.sum(F.when(F.col("is_withdrawal"), 0).otherwise(F.col("delta"))).alias("moved")
    moves = stored(rows.groupBy(*_PIECE).agg(moved), "piece-moves")

    # At first, as if nothing had been paid, and every id accepted where it first occurs.
    again = stored(_starts(moves, None), "piece-starts")
    accepted = _first_accepted(rows.where(F.col("repeated") & (F.col("delta") > 0)))
    decided = None
    while True:
        fresh = _scanned(rows, again, accepted)
        if decided is not None:
            fresh = decided.join(again, _PIECE, "left_anti").unionByName(fresh)
        decided = stored(fresh, "piece-decisions")

        applied, short = F.col("outcome") == "applied", F.col("outcome") == "insufficient_funds"
        found = decided.groupBy(*_PIECE).agg(
            F.first("start").alias("used"),
            F.sum(F.when(applied, F.col("delta"))).alias("paid"),
            F.min(F.when(applied, F.col("avail_before") - F.col("delta"))).alias("may_fall"),
            F.min(F.when(short, F.col("delta") - F.col("avail_before"))).alias("may_rise"))
        accepted = _first_accepted(decided.where(F.col("repeated") & applied))
        other_ids = _with_accepted(decided.where("repeated"), accepted).where(~F.col("by_seq").eqNullSafe(F.col("known_seq")))
        off = F.col("start") - F.col("used")
        starts = stored(
            _starts(moves, found.select(*_PIECE, "paid")).join(found, _PIECE)
            .join(other_ids.select(*_PIECE).distinct().withColumn("other_ids", F.lit(True)), _PIECE, "left")
            .select(*_PIECE, "start", off.cast(MONEY).alias("off"),
                    F.coalesce(F.col("other_ids"), -off > F.col("may_fall"), F.lit(False)).alias("too_low"),
                    F.coalesce(off >= F.col("may_rise"), F.lit(False)).alias("too_high")), "piece-starts")
        again = starts.where("too_low or too_high").select(*_PIECE, "start")
        if again.isEmpty():
            break
    shifted = decided.drop("start").join(starts.select(*_PIECE, "off"), _PIECE).withColumns(
        {c: (F.col(c) + F.col("off")).cast(MONEY) for c in ("avail_before", "avail_after")})
    return small.unionByName(shifted.withColumn("sub", F.floor(F.col("sub") / _BOOKS).cast("bigint")).select(*small.columns))
