"""The ledger: replay each client's transactions and decide every row's fate.

Rules, per client, in the order of :mod:`tallybook.operators.order`:

* the first deposit row opens the account, even if it is refused; earlier rows
  of any kind find no account;
* deposit (amount cut to 4 places): refused if the account is locked, if the id
  already has an accepted deposit, or if not positive; else ``available += a``;
* withdraw (amount rounded half to even): refused if no account, locked, the id
  already has an accepted withdrawal, not positive, or above ``available``;
  else ``available -= a``;
* dispute of an accepted, undisputed deposit moves its amount to ``held``;
  resolve returns it; chargeback removes it and locks the account for good.

How it runs. Only withdrawals need a sequential pass. Everything else is
decided with windows and aggregates:

1. Rows are shuffled once, by client. Among the rows of a ``(client, tx)``, the first positive
   deposit is the candidate; among the control rows after it, a deposit is under
   dispute exactly when the previous control row was a dispute (``lag``), which
   decides every dispute, resolve and chargeback.
2. Per client, find the opening row and the first effective chargeback, the lock. A
   candidate after the lock is void, and so are its control rows; this is not
   circular, since the locking chargeback's own deposit precedes it.
3. In the same partitions, rows go in order through the scan of
   :mod:`tallybook.operators.withdrawals`, which decides the withdrawals.

Very large clients would fill a task. Their rows are partitioned by ``(client, tx)``,
the state of step 2 is joined back to them, and their funds check is shared out.

A ledger that goes on from stored accounts and ids takes them as rows that come before
all others, so that they go through the same single shuffle.

The result is the journal: one row per valid row with its outcome and its
change to ``available`` and ``held``. Account balances are its sums.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.text import MONEY
from tallybook.operators.order import order_key
from tallybook.operators.pieces import LargeClients, decide_in_pieces
from tallybook.operators.withdrawals import decide_among_all, decide_withdrawals
from tallybook.session import stored

JOURNAL_COLUMNS = [
    "seq",
    "ts",
    "feed_id",
    "client",
    "sub",
    "tx",
    "type",
    "ok",
    "posted",
    "outcome",
    "d_available",
    "d_held",
    "ref_seq",
    "ref_amount",
    "ref_feed",
    "avail_before",
    "avail_after",
]

# Whether a row is an applied chargeback, and sums up to the row, itself included.
RUNNING_COLUMNS = ["charged", "run_d_available", "run_d_held", "run_charged", "run_rows"]

CONTROL = ("dispute", "resolve", "chargeback")
OPENING = "opening"  # the type of the journal row that brings a stored account's funds
KNOWN = "known"  # the type of a row that brings what is stored about an id; it ends before the journal


# Order keys of what was stored before the first row: accounts and deposits, then locks.
_BEFORE, _THEN = -(1 << 63), -(1 << 63) + 1
ACCOUNT_STATE = ["client", "available", "held", "locked"]
ID_STATE = ["client", "tx", "deposit_seq", "deposit_amount", "deposit_feed", "disputed", "withdrawal_seq", "withdrawal_amount"]


def _zero():
    return F.lit(0).cast(MONEY)


def _stored_key(k1: int):
    return F.struct(F.lit(k1).cast("bigint").alias("k1"), F.lit(0).alias("k2"), F.lit(k1).cast("bigint").alias("seq"))


def _with_payments(scanned: DataFrame) -> DataFrame:
    paid = F.col("is_withdrawal") & (F.col("outcome") == "applied")
    return scanned.withColumn("d_available", F.when(paid, -F.col("posted")).otherwise(F.col("d_available")).cast(MONEY))


def _in_books(stored: DataFrame | None) -> DataFrame | None:
    """Stored state with the book it belongs to, by default a client's only one."""
    return stored if stored is None or "sub" in stored.columns else stored.withColumn("sub", F.lit(0).cast("bigint"))


class Ledger:
    """Settlement of a set of valid rows (see :func:`classify.ledger_rows`).

    ``hold`` is the withdrawal hold: ``0`` (arrival order), a duration, or
    ``"end"``; ``order`` replaces the order key that follows from it. ``sub`` optionally
    names a bigint column that splits a client's rows into independent books (for example
    one replay per snapshot day); the book key is then ``(client, sub)``. ``large`` names
    clients whose funds check is shared out (see :mod:`tallybook.operators.pieces`).
    ``gathered`` says that ``rows`` are partitioned by client already.

    A ledger may go on from an earlier one: ``accounts`` (``ACCOUNT_STATE``) has the accounts
    that are open from the start, one row per client; ``ids`` (``ID_STATE``) has the accepted deposit
    and withdrawal of each ``(client, tx)``, as far as the rows may refer to them. With ``sub``,
    both have a column ``sub`` that names the book. The attributes are lazily built DataFrames
    sharing one plan.
    """

    def __init__(self, rows: DataFrame, hold=0, sub: str | None = None, scan_partitions: int | None = None,
                 large: LargeClients | None = None, accounts: DataFrame | None = None, ids: DataFrame | None = None,
                 order: Column | None = None, gathered: bool = False):
        self.hold = hold
        self.scan_partitions = scan_partitions
        self.large = large
        self.opening = _in_books(accounts)
        self.ids = _in_books(ids)
        self.order = order_key(hold) if order is None else order
        self.placed = rows.withColumn("sub", F.col(sub).cast("bigint") if sub else F.lit(0).cast("bigint"))
        self.rows = self.placed.withColumn("ok", self.order)
        self.book = ["client", "sub"]
        self.sub = sub and "sub"
        self.gathered = gathered
        self.journal_stored = False
        self.whole_books = True  # whether a task takes a book as a whole

    def parts(self) -> tuple[Ledger, Ledger]:
        """The ledger of the other clients and that of the large ones."""
        is_large = F.col("client").isin(self.large.clients)

        def part(which: Column, large: LargeClients | None) -> Ledger:
            accounts, ids = (None if t is None else t.where(which) for t in (self.opening, self.ids))
            return Ledger(self.placed.where(which), self.hold, self.sub, self.scan_partitions, large, accounts, ids, order=self.order)

        others, theirs = part(~is_large, None), part(is_large, self.large)
        theirs.whole_books = False
        return others, theirs

    def _of_both(self, table: str) -> DataFrame:
        """A table of this ledger, with the large clients settled apart from the others."""
        others, theirs = self.parts()
        return getattr(others, table).unionByName(getattr(theirs, table))

    def _with_stored(self) -> DataFrame:
        """The rows and, as rows of their own types, the stored accounts and ids."""
        rows = self.placed
        if self.opening is not None:
            funds = F.struct(F.col("available").cast(MONEY).alias("available"), F.col("held").cast(MONEY).alias("held"), "locked")
            rows = rows.unionByName(self.opening.select(*self.book, F.lit(OPENING).alias("type"), funds.alias("account")), allowMissingColumns=True)
        if self.ids is not None:
            rows = rows.unionByName(self.ids.select(*self.book, "tx", F.lit(KNOWN).alias("type"), F.struct(*ID_STATE[2:]).alias("known")),
                                    allowMissingColumns=True)
        return rows

    def _ordered(self, rows: DataFrame) -> DataFrame:
        if self.opening is None and self.ids is None:
            return rows.withColumn("ok", self.order)
        return rows.withColumn("ok", F.when(F.col("type").isin(OPENING, KNOWN), _stored_key(_BEFORE)).otherwise(self.order))

    def _was_locked(self) -> Column:
        """Whether a row brings a stored account that is locked."""
        return F.lit(False) if self.opening is None else F.coalesce(F.col("account.locked"), F.lit(False))

    # -- step 1: per (book, tx) ----------------------------------------------
    @cached_property
    def _by_id(self) -> DataFrame:
        r = self._with_stored()
        if self.whole_books and not self.gathered:
            # The order is added after the shuffle, as it repeats other columns. A constant among the
            # keys would make the windows below shuffle again.
            keys = ["client", "sub"] if self.sub else ["client"]
            r = r.repartition(self.scan_partitions, *keys) if self.scan_partitions else r.repartition(*keys)
        r = self._ordered(r)
        wt = Window.partitionBy(*self.book, "tx")
        t = F.col("type")
        first_positive = F.min(
            F.when(
                (t == "deposit") & (F.col("posted") > 0),
                F.struct(
                    F.col("ok").alias("ok"),
                    F.col("seq").alias("seq"),
                    F.col("posted").alias("amount"),
                    F.col("feed_id").alias("feed_id"),
                ),
            )
        ).over(wt)
        if self.ids is not None:
            r = r.withColumn("known", F.max("known").over(wt))  # at most one row of an id has it
            known = F.struct(_stored_key(_BEFORE).alias("ok"), F.col("known.deposit_seq").alias("seq"),
                             F.col("known.deposit_amount").cast(r.schema["posted"].dataType).alias("amount"), F.col("known.deposit_feed").alias("feed_id"))
            first_positive = F.coalesce(F.when(F.col("known.deposit_seq").isNotNull(), known), first_positive)
        r = r.withColumn("cand", first_positive)
        r = r.withColumn("repeated", F.count(F.when(t == "withdraw", F.lit(1))).over(wt) > 1)
        r = r.withColumn(
            "matched",
            t.isin(*CONTROL) & F.col("cand").isNotNull() & (F.col("ok") > F.col("cand.ok")),
        )
        wm = Window.partitionBy(*self.book, "tx", "matched").orderBy("ok")
        prev = F.lag(t).over(wm)
        if self.ids is not None:
            prev = F.coalesce(prev, F.when(F.col("known.disputed"), "dispute"))
        was_open = F.col("matched") & F.coalesce(prev == "dispute", F.lit(False))
        r = r.withColumn("was_open", was_open)
        effective = F.col("matched") & F.when(t == "dispute", ~F.col("was_open")).otherwise(
            F.col("was_open")
        )
        return r.withColumn("effective", effective)

    # -- step 2: per book ------------------------------------------------------
    @cached_property
    def client_state(self) -> DataFrame:
        """``client, sub, open (ok, seq, ts), lock (ok, seq, ts, tx)`` for every book with rows."""
        if self.large and self.whole_books:
            return self._of_both("client_state")
        r = self._by_id
        t = F.col("type")
        lock = F.struct(F.col("ok").alias("ok"), F.col("seq").alias("seq"), F.col("ts").alias("ts"), F.col("tx").alias("tx"))
        return r.groupBy(*self.book).agg(
            F.min(
                F.when(
                    t.isin("deposit", OPENING),
                    F.struct(F.col("ok").alias("ok"), F.col("seq").alias("seq"), F.col("ts").alias("ts")),
                )
            ).alias("open"),
            F.min(
                F.when(self._was_locked(), lock.withField("ok", _stored_key(_THEN)))
                .when(F.col("effective") & (t == "chargeback"), lock)
            ).alias("lock"),
        )

    # -- step 3: outcomes of everything but the funds check ----------------------
    @cached_property
    def _decided(self) -> DataFrame:
        """Every row with the outcome decided so far (withdrawals wait for the scan).

        Nothing is persisted here: Spark would go on using the persisted rows after
        new feed files have landed. The branches that read this frame share its
        shuffles within a query.
        """
        t = F.col("type")
        ok = F.col("ok")
        if self.whole_books:
            book = Window.partitionBy(*self.book)
            r = self._by_id.withColumns({
                "open": F.min(F.when(t.isin("deposit", OPENING), ok)).over(book),
                "lock": F.min(F.when(self._was_locked(), _stored_key(_THEN)).when(F.col("effective") & (t == "chargeback"), ok)).over(book)})
        else:
            state = self.client_state.select(*self.book, F.col("open.ok").alias("open"), F.col("lock.ok").alias("lock"))
            r = self._by_id.join(state, self.book, "left")
        no_account = F.col("open").isNull() | (ok < F.col("open"))
        locked_now = F.col("lock").isNotNull() & (ok > F.col("lock"))
        cand_valid = F.col("cand").isNotNull() & (
            F.col("lock").isNull() | (F.col("cand.ok") < F.col("lock"))
        )
        live = F.col("matched") & cand_valid
        outcome = (
            F.when(t == "deposit",
                   F.when(locked_now, "locked")
                   .when(cand_valid & (F.col("cand.ok") < ok), "duplicate")
                   .when(F.col("posted") <= 0, "non_positive")
                   .otherwise("applied"))
            .when(no_account, "no_account")
            .when(t == "withdraw", F.when(locked_now, "locked"))
            .when(t == "dispute",
                  F.when(live & F.col("was_open"), "already_disputed")
                  .when(live, "applied")
                  .otherwise("unknown_deposit"))
            .otherwise(F.when(live & F.col("was_open"), "applied").otherwise("not_disputed"))
        )
        if self.ids is not None:
            r = r.where(t != KNOWN)
        if self.opening is not None:
            outcome = F.when(t == OPENING, F.when(self._was_locked(), "locked").otherwise("applied")).otherwise(outcome)
        r = r.withColumn("outcome", outcome)
        applied = F.col("outcome") == "applied"
        d = F.col("cand.amount")
        d_available = (
            F.when(~applied, _zero())
            .when(t == "deposit", F.col("posted"))
            .when(t == "dispute", -d)
            .when(t == "resolve", d)
            .otherwise(_zero())
        )
        d_held = (
            F.when(~applied, _zero())
            .when(t == "dispute", d)
            .when(t.isin("resolve", "chargeback"), -d)
            .otherwise(_zero())
        )
        if self.opening is not None:
            d_available = F.when(t == OPENING, F.col("account.available")).otherwise(d_available)
            d_held = F.when(t == OPENING, F.col("account.held")).otherwise(d_held)
        refers = ((t == "deposit") & (F.col("outcome") == "duplicate")) | (t.isin(*CONTROL) & live)
        known = ("known.withdrawal_seq", "known.withdrawal_amount") if self.ids is not None else (F.lit(None), F.lit(None))
        return r.select(
            "seq",
            "ts",
            "feed_id",
            "client",
            "sub",
            "tx",
            "type",
            "ok",
            "posted",
            "outcome",
            d_available.cast(MONEY).alias("d_available"),
            d_held.cast(MONEY).alias("d_held"),
            F.when(refers, F.col("cand.seq")).alias("ref_seq"),
            F.when(refers, F.col("cand.amount")).alias("ref_amount"),
            F.when(t.isin(*CONTROL) & live, F.col("cand.feed_id")).alias("ref_feed"),
            F.lit(None).cast(MONEY).alias("avail_before"),
            F.lit(None).cast(MONEY).alias("avail_after"),
            "repeated",
            *[F.col(c).cast(kind).alias(name) if isinstance(c, str) else c.cast(kind).alias(name)
              for c, kind, name in zip(known, ("bigint", MONEY), ("known_seq", "known_amount"))],
        )

    # -- step 4: withdrawals -----------------------------------------------------
    def _scan_all(self, decided: DataFrame, along: tuple[str, ...] = ()) -> DataFrame:
        waits = (F.col("type") == "withdraw") & (F.col("outcome").isNull() | (F.col("outcome") == "locked"))
        return decide_among_all(decided.withColumn("is_withdrawal", waits), along)

    @cached_property
    def _scanned(self) -> DataFrame:
        """Every row of books that a task takes as a whole, after the ordered scan."""
        return self._scan_all(self._decided)

    @cached_property
    def withdrawals(self) -> DataFrame:
        """Withdrawals of opened accounts, decided in order, with the balance around each."""
        if self.large and self.whole_books:
            return self._of_both("withdrawals")
        if self.whole_books:
            return self._scanned.where("is_withdrawal").select(
                "client", "sub", "seq", "tx", "ts", "feed_id", F.col("ok.k1").alias("k1"), F.col("ok.k2").alias("k2"),
                F.col("posted").cast(MONEY).alias("delta"), "repeated", "known_seq", "outcome", "avail_before", "avail_after", "ref_seq", "ref_amount")
        d = self._decided
        scanned = (F.col("type") == "withdraw") & (
            F.col("outcome").isNull() | (F.col("outcome") == "locked")
        )
        events = d.withColumn("is_withdrawal", scanned).filter(
            F.col("is_withdrawal") | (F.col("d_available") != 0)
        ).select(
            "client", "sub", "ok", "seq", "tx", "ts", "feed_id", "is_withdrawal",
            F.when(F.col("is_withdrawal"), F.col("posted")).otherwise(F.col("d_available")).alias("delta"),
            (F.col("is_withdrawal") & F.col("repeated") & F.col("outcome").isNull() & F.col("known_seq").isNull()).alias("repeated"),
            F.when(F.col("is_withdrawal"), F.col("outcome")).alias("preset"),
            "known_seq", "known_amount",
        )
        if self.large:
            return decide_in_pieces(events, self.large, self.hold)
        return decide_withdrawals(events, self.scan_partitions)

    @cached_property
    def journal(self) -> DataFrame:
        """One row per valid row: outcome, ``d_available``, ``d_held`` and references.

        ``ref_seq``/``ref_amount`` give the accepted row a duplicate repeats, or
        the deposit a dispute, resolve or chargeback refers to (``ref_feed`` is
        that deposit's feed). ``avail_before``/``avail_after`` are set for
        withdrawals of opened accounts.
        """
        if self.large and self.whole_books:
            return self._of_both("journal")
        if self.whole_books:
            return _with_payments(self._scanned).select(*JOURNAL_COLUMNS)
        d = self._decided
        settled = d.filter(
            ~((F.col("type") == "withdraw") & (F.col("outcome").isNull() | (F.col("outcome") == "locked")))
        )
        w = self.withdrawals
        applied = F.col("outcome") == "applied"
        scanned = w.select(
            "seq",
            "ts",
            "feed_id",
            "client",
            "sub",
            "tx",
            F.lit("withdraw").alias("type"),
            F.struct(F.col("k1").alias("k1"), F.col("k2").alias("k2"), F.col("seq").alias("seq")).alias("ok"),
            F.col("delta").alias("posted"),
            "outcome",
            F.when(applied, -F.col("delta")).otherwise(_zero()).cast(MONEY).alias("d_available"),
            _zero().alias("d_held"),
            "ref_seq",
            "ref_amount",
            F.lit(None).cast("bigint").alias("ref_feed"),
            "avail_before",
            "avail_after",
        )
        return settled.select(*JOURNAL_COLUMNS).unionByName(scanned)

    @cached_property
    def running(self) -> DataFrame:
        """The journal of opened accounts with ``RUNNING_COLUMNS``, for books that a task takes as a whole.

        Only withdrawals wait for the scan, and they change nothing but ``available``. So the other
        sums are known before it, and no row is shuffled again.
        """
        until = Window.partitionBy(*self.book).orderBy("ok").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        charged = (F.col("type") == "chargeback") & (F.col("outcome") == "applied")
        found = F.coalesce(F.col("outcome"), F.lit("")) != "no_account"
        summed = self._decided.withColumn("charged", charged.cast("bigint")).withColumns({
            "run_d_held": F.sum("d_held").over(until).cast(MONEY), "run_charged": F.sum("charged").over(until),
            "run_rows": F.count(F.when(found, 1)).over(until)})
        rows = _with_payments(self._scan_all(summed, ("charged", "run_d_held", "run_charged", "run_rows")))
        return rows.where(F.col("outcome") != "no_account").withColumnRenamed("balance", "run_d_available").select(
            *JOURNAL_COLUMNS, *RUNNING_COLUMNS)

    def store_journal(self) -> DataFrame:
        """Write the journal once, for all tables that are derived from it after this."""
        if not self.journal_stored:
            self.journal = stored(self.journal, "journal")
            self.journal_stored = True
        return self.journal

    @cached_property
    def accounts_by_book(self) -> DataFrame:
        """One row per opened book: ``client, sub, available, held, total, locked``."""
        j = self.journal.filter(F.col("outcome") != "no_account")
        agg = j.groupBy(*self.book).agg(
            F.sum("d_available").alias("available"),
            F.sum("d_held").alias("held"),
            F.max(((F.col("type") == "chargeback") & (F.col("outcome") == "applied"))
                  | ((F.col("type") == OPENING) & (F.col("outcome") == "locked"))).alias("locked"),
        )
        return agg.select(
            *self.book,
            F.col("available").cast(MONEY).alias("available"),
            F.col("held").cast(MONEY).alias("held"),
            (F.col("available") + F.col("held")).cast(MONEY).alias("total"),
            "locked",
        )

    @cached_property
    def accounts(self) -> DataFrame:
        """One row per opened account: ``client, available, held, total, locked``."""
        return self.accounts_by_book.drop("sub")

    @cached_property
    def after_opening(self) -> DataFrame:
        """``seq, client, type`` of every row that found an account; needs no funds check."""
        if self.large and self.whole_books:
            return self._of_both("after_opening")
        found = F.coalesce(F.col("outcome"), F.lit("")) != "no_account"
        return self._decided.filter(found & (F.col("type") != OPENING)).select("seq", "client", "type")
