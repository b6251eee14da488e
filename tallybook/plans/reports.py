"""Reports over a settled ledger.

Each function takes DataFrames (the raw feed, a :class:`Ledger`) and returns a
DataFrame; none of them collects data to the driver. Most are one filter or
one aggregate over the journal; the running balances use the two-level
running totals of :mod:`tallybook.operators.prefix`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.text import MONEY
from tallybook.operators.classify import annotate, ledger_rows
from tallybook.operators.ledger import CONTROL, JOURNAL_COLUMNS, RUNNING_COLUMNS, Ledger
from tallybook.operators.prefix import ROWS_PER_BUCKET, longest_group, running_totals, seq_buckets
from tallybook.session import stored

ACCOUNT_COLUMNS = ["client", "available", "held", "total", "locked"]


def utc_day(col: str = "ts"):
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(col)) / 86_400_000_000).cast("int"))


# -- outcome tables ------------------------------------------------------------


def apply_deposits(ledger: Ledger) -> DataFrame:
    j = ledger.journal.filter(F.col("type") == "deposit")
    return j.select("seq", "client", "tx", F.col("posted").alias("amount"), "outcome")


def apply_withdrawals(ledger: Ledger) -> DataFrame:
    j = ledger.journal.filter(F.col("type") == "withdraw")
    return j.select(
        "seq", "client", "tx", F.col("posted").alias("amount"), "outcome",
        F.col("avail_after").alias("available_after"),
    )


def _apply_control(ledger: Ledger, kind: str) -> DataFrame:
    j = ledger.journal.filter(F.col("type") == kind)
    amount = F.when(F.col("outcome") == "applied", F.abs(F.col("d_held"))).cast(MONEY)
    return j.select("seq", "client", "tx", "outcome", amount.alias("amount"))


def apply_disputes(ledger: Ledger) -> DataFrame:
    return _apply_control(ledger, "dispute")


def apply_resolves(ledger: Ledger) -> DataFrame:
    return _apply_control(ledger, "resolve")


def apply_chargebacks(ledger: Ledger) -> DataFrame:
    return _apply_control(ledger, "chargeback")


def transaction_outcomes(raw: DataFrame, ledger: Ledger) -> DataFrame:
    """Audit journal: every feed row, skipped ones included, with its effect."""
    skipped = annotate(raw).filter(F.col("reason").isNotNull()).select(
        "seq", "ts", "feed_id", "client",
        F.lit(None).cast("string").alias("type"),
        F.col("reason").alias("outcome"),
        F.lit(0).cast(MONEY).alias("d_available"),
        F.lit(0).cast(MONEY).alias("d_held"),
        F.lit(None).cast(MONEY).alias("posted"),
    )
    kept = ledger.journal.select(
        "seq", "ts", "feed_id", "client", "type", "outcome", "d_available", "d_held", "posted"
    )
    return skipped.unionByName(kept)


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("type", "outcome").agg(F.count(F.lit(1)).alias("rows"))


# -- registers -----------------------------------------------------------------


def open_accounts(ledger: Ledger) -> DataFrame:
    s = ledger.client_state.filter(F.col("open").isNotNull())
    return s.select("client", F.col("open.seq").alias("opened_seq"), F.col("open.ts").alias("opened_ts"))


def lock_accounts(ledger: Ledger) -> DataFrame:
    s = ledger.client_state.filter(F.col("lock").isNotNull())
    return s.select(
        "client",
        F.col("lock.seq").alias("lock_seq"),
        F.col("lock.ts").alias("lock_ts"),
        F.col("lock.tx").alias("lock_tx"),
    )


def drop_orphan_transactions(ledger: Ledger) -> DataFrame:
    return ledger.after_opening


def dedup_deposits(ledger: Ledger) -> DataFrame:
    j = ledger.journal.filter((F.col("type") == "deposit") & (F.col("outcome") == "applied"))
    return j.select("client", "tx", "seq", F.col("posted").alias("amount"))


def dedup_withdrawals(ledger: Ledger) -> DataFrame:
    j = ledger.journal.filter((F.col("type") == "withdraw") & (F.col("outcome") == "applied"))
    return j.select("client", "tx", "seq", F.col("posted").alias("amount"))


def match_disputed_deposits(ledger: Ledger) -> DataFrame:
    j = ledger.journal.filter(F.col("type").isin(*CONTROL) & (F.col("outcome") != "no_account"))
    return j.select(
        "seq", "client", "tx",
        F.col("ref_seq").alias("deposit_seq"),
        F.col("ref_amount").alias("deposit_amount"),
    )


def duplicate_submissions(ledger: Ledger) -> DataFrame:
    j = ledger.journal.filter(
        F.col("type").isin("deposit", "withdraw") & (F.col("outcome") == "duplicate")
    )
    return j.select(
        "seq", "client", "tx", "type",
        F.col("ref_seq").alias("original_seq"),
        (F.col("posted") == F.col("ref_amount")).alias("same_amount"),
    )


def refused_withdrawals(ledger: Ledger) -> DataFrame:
    j = ledger.journal.filter((F.col("type") == "withdraw") & (F.col("outcome") == "insufficient_funds"))
    return j.select(
        "seq", "client", "tx",
        F.col("posted").alias("amount"),
        F.col("avail_before").alias("available"),
        (F.col("posted") - F.col("avail_before")).cast(MONEY).alias("shortfall"),
    )


def _applied_controls(ledger: Ledger) -> DataFrame:
    return ledger.journal.filter(F.col("type").isin(*CONTROL) & (F.col("outcome") == "applied"))


def open_disputes(ledger: Ledger) -> DataFrame:
    """Deposits under dispute after the whole feed: the last applied control row is a dispute."""
    last = _applied_controls(ledger).groupBy("client", "tx").agg(
        F.max_by(
            F.struct("type", "seq", "ref_amount", "ref_feed"), F.col("ok")
        ).alias("last")
    )
    return last.filter(F.col("last.type") == "dispute").select(
        "client", "tx",
        F.col("last.ref_amount").alias("amount"),
        F.col("last.seq").alias("disputed_seq"),
        F.col("last.ref_feed").alias("feed_id"),
    )


def dispute_episodes(ledger: Ledger) -> DataFrame:
    """Every applied dispute with the applied resolve or chargeback that ended it."""
    c = _applied_controls(ledger)
    w = Window.partitionBy("client", "tx").orderBy("ok")
    nxt = c.select(
        "client", "tx", "type", "seq", "ts", "ref_amount",
        F.lead("type").over(w).alias("next_type"),
        F.lead("seq").over(w).alias("next_seq"),
        F.lead("ts").over(w).alias("next_ts"),
    ).filter(F.col("type") == "dispute")
    closed = F.col("next_type").isNotNull()
    closed_ts = F.when(closed, F.col("next_ts"))
    return nxt.select(
        "client", "tx",
        F.col("seq").alias("opened_seq"),
        F.col("ts").alias("opened_ts"),
        F.when(closed, F.col("next_seq")).alias("closed_seq"),
        closed_ts.alias("closed_ts"),
        F.when(closed, F.col("next_type")).alias("closed_by"),
        F.col("ref_amount").alias("amount"),
        ((F.unix_micros(closed_ts) - F.unix_micros(F.col("ts"))) / F.lit(1_000_000.0)).alias(
            "held_seconds"
        ),
    )


def chargeback_losses(ledger: Ledger, partner_feeds: DataFrame) -> DataFrame:
    cb = ledger.journal.filter((F.col("type") == "chargeback") & (F.col("outcome") == "applied"))
    agg = cb.groupBy(F.col("ref_feed").alias("feed_id")).agg(
        F.count(F.lit(1)).alias("chargebacks"),
        F.count_distinct("client").alias("clients"),
        F.sum("ref_amount").cast(MONEY).alias("amount"),
    )
    return agg.join(partner_feeds.select("feed_id", "partner_code"), "feed_id", "left").select(
        "feed_id", "partner_code", "chargebacks", "clients", "amount"
    )


def held_funds_by_feed(ledger: Ledger, partner_feeds: DataFrame) -> DataFrame:
    agg = open_disputes(ledger).groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("disputes"),
        F.count_distinct("client").alias("clients"),
        F.sum("amount").cast(MONEY).alias("held"),
    )
    return agg.join(partner_feeds.select("feed_id", "partner_code"), "feed_id", "left").select(
        "feed_id", "partner_code", "disputes", "clients", "held"
    )


# -- balances ------------------------------------------------------------------


def running_book(ledger: Ledger, rows_per_bucket: int | None = None) -> DataFrame:
    """The journal of opened accounts with running sums up to each row, itself included.

    ``run_d_available`` and ``run_d_held`` are balances, ``run_charged`` counts applied
    chargebacks and ``run_rows`` rows. They come from the settlement's own pass. For large clients, for
    a stored journal and if ``rows_per_bucket`` is given, they are computed from the journal: if a
    client has more rows than a bucket, in two levels (per seq bucket, then inside it), so that its
    history is spread over many tasks.
    """
    if rows_per_bucket is None and ledger.whole_books and not ledger.journal_stored:
        if not ledger.large:
            return ledger.running
        others, theirs = ledger.parts()
        return others.running.unionByName(running_book(theirs).select(*JOURNAL_COLUMNS, *RUNNING_COLUMNS))
    kwargs = {} if rows_per_bucket is None else {"rows_per_bucket": rows_per_bucket}
    # The buckets are sized on the ledger's input, which costs no settlement.
    place = "seq" if ledger.hold in (0, None) else "_k1"
    bucket = None
    if longest_group(ledger.rows, ledger.book) > kwargs.get("rows_per_bucket", ROWS_PER_BUCKET):
        bucket = seq_buckets(ledger.rows.select("seq", F.col("ok.k1").alias("_k1")), place, **kwargs)
        ledger.store_journal()  # it is read twice below
    charged = (F.col("type") == "chargeback") & (F.col("outcome") == "applied")
    j = ledger.journal.filter(F.col("outcome") != "no_account").withColumns({
        "charged": charged.cast("bigint"), "rows": F.lit(1).cast("bigint"), "_k1": F.col("ok.k1"), "_k2": F.col("ok.k2")})
    return running_totals(j, ["client", "sub"], ["_k1", "_k2", "seq"], bucket, sums=["d_available", "d_held", "charged", "rows"])


def running_balances(ledger: Ledger, rows_per_bucket: int | None = None) -> DataFrame:
    """The book after every row of an opened account, with the row's outcome."""
    return running_book(ledger, rows_per_bucket).select(
        "seq", "client", "type", "outcome",
        F.col("run_d_available").cast(MONEY).alias("available"),
        F.col("run_d_held").cast(MONEY).alias("held"),
        (F.col("run_d_available") + F.col("run_d_held")).cast(MONEY).alias("total"),
        (F.col("run_charged") > 0).alias("locked"),
    )


def negative_balance_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.filter(F.col("available") < 0).select(*ACCOUNT_COLUMNS)


def top_clients_by_total(accounts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` accounts with the most total funds (ties by client)."""
    top = accounts.orderBy(F.col("total").desc(), F.col("client").asc()).limit(n)
    w = Window.orderBy(F.col("total").desc(), F.col("client").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "client", "total", "available", "held", "locked"
    )


def locked_account_report(ledger: Ledger) -> DataFrame:
    """Every locked account with its book and what happened around its lock, from one pass over the journal."""
    kind, outcome = F.col("type"), F.col("outcome")
    charged_back = (kind == "chargeback") & (outcome == "applied")
    per_client = ledger.journal.groupBy("client").agg(
        F.sum("d_available").cast(MONEY).alias("available"),
        F.sum("d_held").cast(MONEY).alias("held"),
        F.sum(F.when(charged_back, F.col("ref_amount"))).cast(MONEY).alias("charged_back"),
        F.count(F.when(kind.isin("deposit", "withdraw") & (outcome == "locked"), F.lit(1))).alias("refused_after_lock"),
    )
    locks = ledger.client_state.filter(F.col("lock").isNotNull()).select("client", F.col("lock.ts").alias("lock_ts"))
    return per_client.join(locks, "client").select(
        "client", "lock_ts", "available", "held", (F.col("available") + F.col("held")).cast(MONEY).alias("total"),
        "charged_back", "refused_after_lock"
    )


def hold_sensitivity(accounts_now: DataFrame, accounts_held: DataFrame) -> DataFrame:
    """Clients whose book differs between two holds (or is opened under one only)."""
    a = accounts_now.select(
        "client",
        F.col("available").alias("available_0"),
        F.col("held").alias("held_0"),
        F.col("locked").alias("locked_0"),
    )
    b = accounts_held.select(
        "client",
        F.col("available").alias("available_day"),
        F.col("held").alias("held_day"),
        F.col("locked").alias("locked_day"),
    )
    j = a.join(b, "client", "full_outer")
    differs = (
        ~F.col("available_0").eqNullSafe(F.col("available_day"))
        | ~F.col("held_0").eqNullSafe(F.col("held_day"))
        | ~F.col("locked_0").eqNullSafe(F.col("locked_day"))
    )
    return j.filter(differs)


def reconcile_account_book(accounts: DataFrame, book: DataFrame) -> DataFrame:
    a = accounts.select(
        "client", F.col("available").alias("a_av"), F.col("held").alias("a_he"),
        F.col("total").alias("a_to"), F.col("locked").alias("a_lo"), F.lit(True).alias("in_feed"),
    )
    b = book.select(
        "client", F.col("available").alias("b_av"), F.col("held").alias("b_he"),
        F.col("total").alias("b_to"), F.col("locked").alias("b_lo"), F.lit(True).alias("in_book"),
    )
    j = a.join(b, "client", "full_outer")
    both = F.col("in_feed").isNotNull() & F.col("in_book").isNotNull()
    same = (
        (F.col("a_av") == F.col("b_av")) & (F.col("a_he") == F.col("b_he"))
        & (F.col("a_to") == F.col("b_to")) & (F.col("a_lo") == F.col("b_lo"))
    )
    status = (
        F.when(both & same, "match")
        .when(both, "differs")
        .when(F.col("in_book").isNotNull(), "only_book")
        .otherwise("only_feed")
    )
    return j.select(
        "client",
        status.alias("status"),
        F.when(both, F.col("a_av") - F.col("b_av")).cast(MONEY).alias("d_available"),
        F.when(both, F.col("a_he") - F.col("b_he")).cast(MONEY).alias("d_held"),
        F.when(both, F.col("a_to") - F.col("b_to")).cast(MONEY).alias("d_total"),
        F.when(both, F.col("a_lo") != F.col("b_lo")).alias("locked_changed"),
    )


def point_in_time_rows(raw: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Feed rows stamped before ``cutoff``, whenever they arrived."""
    return raw.filter(F.col("ts") < F.lit(cutoff))


# -- feed statistics -------------------------------------------------------------


def daily_flow_totals(outcomes: DataFrame) -> DataFrame:
    applied = F.col("outcome") == "applied"
    dep = applied & (F.col("type") == "deposit")
    wd = applied & (F.col("type") == "withdraw")
    cb = applied & (F.col("type") == "chargeback")
    zero = F.lit(0).cast(MONEY)
    return outcomes.groupBy(utc_day().alias("day")).agg(
        F.count(F.when(dep, F.lit(1))).alias("deposits"),
        F.coalesce(F.sum(F.when(dep, F.col("posted"))), zero).cast(MONEY).alias("deposited"),
        F.count(F.when(wd, F.lit(1))).alias("withdrawals"),
        F.coalesce(F.sum(F.when(wd, F.col("posted"))), zero).cast(MONEY).alias("withdrawn"),
        F.coalesce(F.sum(F.when(cb, -F.col("d_held"))), zero).cast(MONEY).alias("charged_back"),
    )


def client_activity_summary(raw: DataFrame) -> DataFrame:
    a = annotate(raw)
    valid = F.col("reason").isNull()

    def kind_count(kind: str):
        return F.count(F.when(valid & (F.col("kind") == kind), F.lit(1)))

    return a.groupBy("client").agg(
        F.count(F.lit(1)).alias("rows"),
        kind_count("deposit").alias("deposits"),
        kind_count("withdraw").alias("withdrawals"),
        kind_count("dispute").alias("disputes"),
        kind_count("resolve").alias("resolves"),
        kind_count("chargeback").alias("chargebacks"),
        F.count(F.when(~valid, F.lit(1))).alias("skipped"),
        F.count_distinct("feed_id").alias("feeds"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def _prior_max_ts(df: DataFrame, key: str, rows_per_bucket: int | None) -> DataFrame:
    """Add ``prior_ts``: the largest ``ts`` among rows of the same key with smaller seq."""
    kwargs = {} if rows_per_bucket is None else {"rows_per_bucket": rows_per_bucket}
    d = df.withColumn("_tsm", F.unix_micros(F.col("ts")))
    r = running_totals(d, [key], "seq", seq_buckets(d, "seq", **kwargs), maxes=["_tsm"], inclusive=False)
    return r.withColumn("prior_ts", F.col("runmax__tsm")).drop("runmax__tsm")


def late_rows_report(raw: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    r = _prior_max_ts(raw.select("seq", "client", "ts"), "client", rows_per_bucket)
    late = r.filter(F.col("_tsm") < F.col("prior_ts"))
    return late.select(
        "seq", "client", "ts",
        ((F.col("prior_ts") - F.col("_tsm")) / F.lit(1_000_000.0)).alias("behind_seconds"),
    )


def feed_quality_report(raw: DataFrame, outcomes: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    late = _prior_max_ts(raw.select("seq", "feed_id", "ts"), "feed_id", rows_per_bucket).select(
        "seq", (F.col("_tsm") < F.col("prior_ts")).alias("late")
    )
    o = outcomes.select("seq", "feed_id", "ts", "outcome").join(late, "seq")

    def count_of(cond):
        return F.count(F.when(cond, F.lit(1)))

    return o.groupBy("feed_id", utc_day().alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        count_of(F.col("outcome") == "bad_amount").alias("bad_amount"),
        count_of(F.col("outcome") == "unknown_type").alias("unknown_type"),
        count_of(F.col("outcome") == "no_account").alias("no_account"),
        count_of(F.col("late")).alias("late"),
    )


def approx_active_clients_daily(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct active clients per UTC day by HyperLogLog++ (relative error ``rsd``)."""
    valid = annotate(raw).filter(F.col("reason").isNull())
    return valid.groupBy(utc_day().alias("day")).agg(
        F.approx_count_distinct("client", rsd).cast("double").alias("clients")
    )


def approx_amount_quantiles(ledger: Ledger, accuracy: int = 10_000) -> DataFrame:
    """p50/p90/p99 of credited deposits and paid withdrawals (rank error 1/accuracy)."""
    j = ledger.journal.filter(F.col("type").isin("deposit", "withdraw") & (F.col("outcome") == "applied"))
    q = F.percentile_approx("posted", [0.5, 0.9, 0.99], accuracy)
    return j.groupBy("type").agg(q.alias("q")).select(
        "type",
        F.col("q")[0].cast(MONEY).alias("p50"),
        F.col("q")[1].cast(MONEY).alias("p90"),
        F.col("q")[2].cast(MONEY).alias("p99"),
    )


def ledger_invariant_violations(ledger: Ledger, rows_per_bucket: int | None = None) -> DataFrame:
    """Rows breaking the ledger's invariants; a correct ledger gives none.

    The feed is settled once, and every check reads the stored journal.
    """
    ledger.store_journal()
    rb = stored(running_balances(ledger, rows_per_bucket).drop("type", "outcome"), "running-balances")
    first_locked = rb.filter(F.col("locked")).groupBy("client").agg(F.min("seq").alias("locked_seq"))
    per_row = rb.join(first_locked, "client", "left").select(
        "client", "seq",
        F.when(F.col("total") != F.col("available") + F.col("held"), "total_mismatch").alias("v1"),
        F.when(F.col("held") < 0, "negative_held").alias("v2"),
        F.when(~F.col("locked") & (F.col("seq") > F.col("locked_seq")), "unlocked_again").alias("v3"),
    )
    row_v = per_row.select(
        "client", "seq", F.explode(F.array_compact(F.array("v1", "v2", "v3"))).alias("violation")
    )
    held = open_disputes(ledger).groupBy("client").agg(F.sum("amount").alias("open_held"))
    end_v = (
        ledger.accounts.join(held, "client", "left")
        .filter(F.col("held") != F.coalesce(F.col("open_held"), F.lit(0)))
        .select("client", F.lit(None).cast("bigint").alias("seq"), F.lit("held_mismatch").alias("violation"))
    )
    return row_v.unionByName(end_v)


def assert_ledger_invariants(violations: DataFrame) -> None:
    """Fail the run when any invariant is broken."""
    bad = violations.limit(5).collect()
    if bad:
        raise AssertionError(f"ledger invariants violated, e.g. {[r.asDict() for r in bad]}")

