"""Batch jobs over the stored ledger tables.

Every job takes a SparkSession and the folder holding the tables
(``ledger_feed``, ``partner_feeds``, ``account_book``, ``feed_files``) and
returns a DataFrame; nothing is collected. Writers for the jobs that persist
their result live in :mod:`tallybook.sources.sinks`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.operators import classify
from tallybook.operators.classify import WITHDRAWAL_ALIAS, ledger_rows
from tallybook.operators.ledger import Ledger
from tallybook.operators.order import HOLD_END, ONE_DAY, hold_withdrawals as _hold_withdrawals
from tallybook.operators.pieces import large_clients
from tallybook.plans import reports
from tallybook.session import task_count
from tallybook.sources import csv_feed
from tallybook.sources.tables import read_feed, read_table

# Cut-off of the point-in-time balance report: 2026-04-01T00:00:00 UTC.
POINT_IN_TIME_CUTOFF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def settled(feed: DataFrame) -> Ledger:
    """The ledger of a raw feed in arrival order."""
    return Ledger(ledger_rows(feed), scan_partitions=task_count(feed.sparkSession, feed.count()), large=large_clients(feed))


def feed_ledger(spark: SparkSession, folder: str, hold=0, type_aliases=None) -> Ledger:
    feed = read_feed(spark, folder)
    return Ledger(ledger_rows(feed, type_aliases), hold=hold, scan_partitions=task_count(spark, feed.count()), large=large_clients(feed, hold))


# -- row-local operators -----------------------------------------------------------


def parse_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return classify.parse_amounts(read_feed(spark, folder))


def classify_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return classify.classify_transactions(read_feed(spark, folder))


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    return classify.rejected_rows(read_feed(spark, folder))


def truncate_deposit_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return classify.truncate_deposit_amounts(read_feed(spark, folder))


def round_withdrawal_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return classify.round_withdrawal_amounts(read_feed(spark, folder))


def filter_positive_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return classify.filter_positive_amounts(read_feed(spark, folder))


def hold_withdrawals(spark: SparkSession, folder: str) -> DataFrame:
    return _hold_withdrawals(ledger_rows(read_feed(spark, folder)), ONE_DAY)


# -- balances ------------------------------------------------------------------------


def account_balances(spark: SparkSession, folder: str) -> DataFrame:
    return feed_ledger(spark, folder).accounts


def account_balances_hold_day(spark: SparkSession, folder: str) -> DataFrame:
    return feed_ledger(spark, folder, hold=ONE_DAY).accounts


def account_balances_hold_end(spark: SparkSession, folder: str) -> DataFrame:
    return feed_ledger(spark, folder, hold=HOLD_END).accounts


def settle_with_type_aliases(spark: SparkSession, folder: str) -> DataFrame:
    return feed_ledger(spark, folder, type_aliases=WITHDRAWAL_ALIAS).accounts


def negative_balance_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.negative_balance_accounts(account_balances(spark, folder))


def top_clients_by_total(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_clients_by_total(account_balances(spark, folder))


def point_in_time_balances(spark: SparkSession, folder: str) -> DataFrame:
    raw = reports.point_in_time_rows(read_feed(spark, folder), POINT_IN_TIME_CUTOFF)
    return Ledger(ledger_rows(raw), hold=0).accounts


def hold_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hold_sensitivity(
        account_balances(spark, folder), account_balances_hold_day(spark, folder)
    )


def reconcile_account_book(spark: SparkSession, folder: str) -> DataFrame:
    return reports.reconcile_account_book(
        account_balances(spark, folder), read_table(spark, folder, "account_book")
    )


def running_balances(spark: SparkSession, folder: str) -> DataFrame:
    return reports.running_balances(feed_ledger(spark, folder))


def ledger_invariant_check(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ledger_invariant_violations(feed_ledger(spark, folder))


def locked_account_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.locked_account_report(feed_ledger(spark, folder))


# -- outcomes and registers --------------------------------------------------------------


def apply_deposits(spark: SparkSession, folder: str) -> DataFrame:
    return reports.apply_deposits(feed_ledger(spark, folder))


def apply_withdrawals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.apply_withdrawals(feed_ledger(spark, folder))


def ledger_feed_chunked_scan(spark: SparkSession, folder: str) -> DataFrame:
    """As ``apply_withdrawals``, with every client above a 200th of the feed cut into pieces, however small the feed."""
    feed = read_feed(spark, folder)
    return reports.apply_withdrawals(Ledger(ledger_rows(feed), large=large_clients(feed, least=1)))


def apply_disputes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.apply_disputes(feed_ledger(spark, folder))


def apply_resolves(spark: SparkSession, folder: str) -> DataFrame:
    return reports.apply_resolves(feed_ledger(spark, folder))


def apply_chargebacks(spark: SparkSession, folder: str) -> DataFrame:
    return reports.apply_chargebacks(feed_ledger(spark, folder))


def open_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.open_accounts(feed_ledger(spark, folder))


def lock_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.lock_accounts(feed_ledger(spark, folder))


def drop_orphan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.drop_orphan_transactions(feed_ledger(spark, folder))


def dedup_deposits(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dedup_deposits(feed_ledger(spark, folder))


def dedup_withdrawals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dedup_withdrawals(feed_ledger(spark, folder))


def match_disputed_deposits(spark: SparkSession, folder: str) -> DataFrame:
    return reports.match_disputed_deposits(feed_ledger(spark, folder))


def duplicate_submissions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.duplicate_submissions(feed_ledger(spark, folder))


def refused_withdrawals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.refused_withdrawals(feed_ledger(spark, folder))


def open_disputes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.open_disputes(feed_ledger(spark, folder)).drop("feed_id")


def dispute_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dispute_episodes(feed_ledger(spark, folder))


def chargeback_losses(spark: SparkSession, folder: str) -> DataFrame:
    return reports.chargeback_losses(feed_ledger(spark, folder), read_table(spark, folder, "partner_feeds"))


def held_funds_by_feed(spark: SparkSession, folder: str) -> DataFrame:
    return reports.held_funds_by_feed(feed_ledger(spark, folder), read_table(spark, folder, "partner_feeds"))


def transaction_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_feed(spark, folder)
    return reports.transaction_outcomes(raw, settled(raw)).select(
        "seq", "client", "outcome", "d_available", "d_held"
    )


def outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_feed(spark, folder)
    return reports.outcome_counts(reports.transaction_outcomes(raw, settled(raw)))


def daily_flow_totals(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_feed(spark, folder)
    return reports.daily_flow_totals(reports.transaction_outcomes(raw, settled(raw)))


def feed_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_feed(spark, folder)
    return reports.feed_quality_report(raw, reports.transaction_outcomes(raw, settled(raw)))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_amount_quantiles(feed_ledger(spark, folder))


# -- feed statistics ---------------------------------------------------------------------


def client_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.client_activity_summary(read_feed(spark, folder))


def late_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.late_rows_report(read_feed(spark, folder))


def approx_active_clients_daily(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_active_clients_daily(read_feed(spark, folder))


def upsert_account_book(spark: SparkSession, folder: str) -> DataFrame:
    """Stored account table merged with freshly settled balances (not written)."""
    from tallybook.plans.book import merge_account_book

    return merge_account_book(
        read_table(spark, folder, "account_book"), account_balances(spark, folder), as_of=F.current_timestamp()
    )


# -- delivered CSV files ---------------------------------------------------------------


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_files").select(
        "file_path", "line_no", "line", "feed_id", "delivered_at"
    )


def validate_feed_headers(spark: SparkSession, folder: str) -> DataFrame:
    return csv_feed.validate_feed_headers(_lines(spark, folder))


def scan_transactions_csv(spark: SparkSession, folder: str) -> DataFrame:
    return csv_feed.scan_transactions_csv(_lines(spark, folder))


def enforce_keys(spark: SparkSession, folder: str) -> DataFrame:
    return csv_feed.enforce_keys(_lines(spark, folder))


def enforce_keys_narrow(spark: SparkSession, folder: str) -> DataFrame:
    return csv_feed.enforce_keys(_lines(spark, folder), narrow=True)


def union_partner_feeds(spark: SparkSession, folder: str) -> DataFrame:
    u = csv_feed.union_partner_feeds(_lines(spark, folder), read_table(spark, folder, "partner_feeds"))
    return u.select("file_path", "line_no", "feed_id", "rank", "ord")


def multi_feed_settlement(spark: SparkSession, folder: str) -> DataFrame:
    return csv_feed.multi_feed_settlement(_lines(spark, folder), read_table(spark, folder, "partner_feeds"))


def settle_feed_csv(spark: SparkSession, folder: str) -> DataFrame:
    return csv_feed.settle_feed_csv(_lines(spark, folder))


def write_accounts_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The report lines of the settled accounts (see ``csv_feed.write_accounts_csv``)."""
    return csv_feed.account_lines(account_balances(spark, folder))


def incremental_daily_settlement(spark: SparkSession, folder: str, state_root: str | None = None) -> DataFrame:
    """Settle the feed in one run per day of arrival, carrying state forward (see ``plans.incremental``).

    ``state_root`` holds the state; by default a new folder under the session's
    ``spark.checkpoint.dir``.
    """
    from tallybook.plans.incremental import settle_daily
    from tallybook.session import new_path

    return settle_daily(spark, read_feed(spark, folder), read_table(spark, folder, "feed_arrivals"),
                        state_root or new_path(spark, "daily-settlement"))


def roll_forward_account_book(spark: SparkSession, folder: str) -> DataFrame:
    """The stored account book with the whole feed applied on top."""
    from tallybook.plans.incremental import roll_forward

    return roll_forward(read_table(spark, folder, "account_book"), read_feed(spark, folder))


# -- jobs that persist their result ------------------------------------------------------


def write_rejected_rows(spark: SparkSession, folder: str, out: str) -> None:
    """Write the quarantine table of skipped feed rows."""
    from tallybook.sources.sinks import write_table

    write_table(rejected_rows(spark, folder), out)


def write_transaction_outcomes(spark: SparkSession, folder: str, out: str) -> None:
    """Write the journal: every feed row's outcome and its effect on the book."""
    from tallybook.sources.sinks import write_table

    write_table(transaction_outcomes(spark, folder), out)


def write_daily_balance_snapshots(spark: SparkSession, folder: str, out: str) -> None:
    """Write the end-of-day snapshots partitioned by day."""
    from tallybook.plans.snapshots import daily_balance_snapshots
    from tallybook.sources.sinks import write_table

    write_table(daily_balance_snapshots(spark, folder), out, partition_by=["day"])


def write_upserted_account_book(spark: SparkSession, folder: str, book_root: str) -> str:
    """Merge fresh balances into the account table at ``book_root`` and commit it atomically.

    The table's committed version is read (or the stored ``account_book`` the
    first time), merged, written as a new version and only then made current. The run
    fails if another one has replaced the table meanwhile.
    """
    from tallybook.plans.book import merge_account_book
    from tallybook.sources.sinks import committed_runs, read_versioned, write_versioned

    number = len(committed_runs(spark, book_root))
    book = read_versioned(spark, book_root)
    if book is None:
        book = read_table(spark, folder, "account_book")
    merged = merge_account_book(book, account_balances(spark, folder), as_of=F.current_timestamp())
    return write_versioned(merged, book_root, number)


def settle_csv_folder(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Settle every CSV file below ``folder`` alone and write its accounts CSV below ``out``.

    Files that break the rules are listed in ``out/rejected`` with the reason; the run goes
    on without them. Returns the written lines (see ``csv_feed.settle_files``).
    """
    csv_feed.settle_files(csv_feed.lines_from_folder(spark, folder), out)
    return csv_feed.read_account_files(spark, out)


def settle_delivered_files(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """As ``settle_csv_folder``, for the stored table of delivered lines."""
    csv_feed.settle_files(_lines(spark, folder), out)
    return csv_feed.read_account_files(spark, out)


def settle_merged_files(spark: SparkSession, folder: str, out: str) -> None:
    """Write the accounts of all accepted files together (``out/accounts``) and the rejected files."""
    from tallybook.sources.sinks import write_table

    write_table(multi_feed_settlement(spark, folder), f"{out}/accounts")
    write_table(csv_feed.rejected_files(_lines(spark, folder)), f"{out}/rejected")


def write_accounts_report(spark: SparkSession, folder: str, out: str) -> None:
    """Write the settled accounts of the feed as one CSV folder with one header line."""
    csv_feed.write_accounts_csv(account_balances(spark, folder), out)


def ingest_delivered_files(spark: SparkSession, folder: str, report: str) -> DataFrame:
    """The data lines of all files that may be read; files with invalid keys fail.

    Every invalid key is written to the new table ``report``, with the line and the reason.
    """
    from tallybook.sources.sinks import write_table

    lines = _lines(spark, folder)
    write_table(csv_feed.enforce_keys(lines, narrow=True), report)
    return csv_feed.scan_transactions_csv(lines)


def checked_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Account balances, failing the run if any ledger invariant is broken."""
    ledger = feed_ledger(spark, folder)
    reports.assert_ledger_invariants(reports.ledger_invariant_violations(ledger))
    return ledger.accounts
