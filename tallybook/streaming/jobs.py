"""Structured Streaming jobs over a live transaction feed.

Two queries, each with its own checkpoint:

* :func:`start_classifier` validates rows as they arrive (stateless) and writes
  kept rows and quarantined rows;
* :func:`start_ledger` settles them. Each batch is a run on top of the stored ledger
  (:mod:`tallybook.plans.incremental`): accounts, accepted ids, open disputes and waiting rows
  carry over from batch to batch, and deposits never expire. The run also has the batch's lock
  alerts, dispute changes and counts.

With a withdrawal hold, every row waits until event time passes its effective time (``ts``, or
``ts + hold`` for a withdrawal), whether its client sends anything more or not. No row is
dropped for being late: one whose proper place has passed is applied at once, and readers of
the accounts settle its client again from the journals.

A batch replayed after a failure or restart counts once: the classifier replaces that batch's
partition, and the ledger finds its run stored. The ``*_view`` readers turn the batch logs
into the current tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallybook.functions.text import normalise_type
from tallybook.operators.classify import annotate, parse_amount
from tallybook.operators.ledger import CONTROL, OPENING, Ledger
from tallybook.operators.order import hold_micros
from tallybook.plans.incremental import LedgerState, with_totals
from tallybook.session import stored

# How long rows wait for earlier ones. Rows that come later still count (see accounts_view).
DEFAULT_LATENESS = dt.timedelta(days=7)
LOGS = {
    "transactions": "seq long, ts timestamp, client long, tx long, type string, amount decimal(38,10)",
    "quarantine": "seq long, client long, type string, amount string, reason string",
    "skipped_counts": "type string, outcome string, rows long",
}
RUN_TABLES = {
    "counts": "type string, outcome string, rows long",
    "locks": "client long, lock_seq long, lock_ts timestamp, lock_tx long",
    "disputes": "client long, tx long, amount decimal(38,4), disputed_seq long, open boolean",
    "progress": "latest long, late long",
}
# A row with this arrival number only carries event time forward (see end_of_input_row).
MARKER_SEQ = (1 << 63) - 1


def end_of_input_row(spark: SparkSession, schema, ts: dt.datetime | None = None) -> DataFrame:
    """A marker row that moves event time far ahead when a feed is closed.

    It has a reserved arrival number and is never settled. Its time stamp lets event time
    pass every held withdrawal.
    """
    ts = ts or dt.datetime(2200, 1, 1, tzinfo=dt.timezone.utc)
    values = {f.name: None for f in schema.fields}
    values.update(seq=MARKER_SEQ, ts=ts, type="resolve", client=0, tx=0, feed_id=0)
    return spark.createDataFrame([tuple(values[f.name] for f in schema.fields)], schema)


def _batch_writer(tables: dict[str, callable], root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name, select in tables.items():
                (
                    select(batch)
                    .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
                    .write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy("batch_id")
                    .parquet(f"{root}/{name}")
                )
        finally:
            batch.unpersist()

    return write


def _start(df: DataFrame, writer, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    w = df.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint).queryName(name)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")).start()


def _spread(rows: DataFrame) -> DataFrame:
    """The same rows, dealt out evenly: a batch that comes in one large file would otherwise be one task's work."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


# -- classification --------------------------------------------------------------------


def classify_stream(raw: DataFrame) -> DataFrame:
    a = annotate(raw)
    return a.select(
        "seq", "ts", "client", "tx", "type", "amount", "reason",
        F.col("kind"),
        F.when(F.col("reason").isNull(), parse_amount(F.col("amount"))).alias("amount_value"),
    )


def start_classifier(raw: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Kept rows to ``root/transactions``; skipped rows with the reason to ``root/quarantine``."""
    tables = {
        "transactions": lambda b: b.filter(F.col("reason").isNull()).select(
            "seq", "ts", "client", "tx", F.col("kind").alias("type"), F.col("amount_value").alias("amount")
        ),
        "quarantine": lambda b: b.filter(F.col("reason").isNotNull()).select(
            "seq", "client", "type", "amount", "reason"
        ),
        "skipped_counts": lambda b: b.filter(F.col("reason").isNotNull()).groupBy(
            F.lit(None).cast("string").alias("type"), F.col("reason").alias("outcome")).agg(F.count(F.lit(1)).alias("rows")),
    }
    return _start(classify_stream(_spread(raw)), _batch_writer(tables, root), checkpoint, available_now, "classifier")


# -- settlement ----------------------------------------------------------------------------


def _counts(journal: DataFrame) -> DataFrame:
    return journal.where(F.col("type") != OPENING).groupBy("type", "outcome").agg(F.count(F.lit(1)).alias("rows"))


def _locks(journal: DataFrame) -> DataFrame:
    """The chargeback that locked an account, for each account that a run locked."""
    charged = (F.col("type") == "chargeback") & (F.col("outcome") == "applied")
    was_locked = (F.col("type") == OPENING) & (F.col("outcome") == "locked")
    found = journal.where(charged | was_locked).groupBy("client").agg(
        F.min(F.when(charged, F.struct("ok", "seq", "ts", "tx"))).alias("lock"), F.max(was_locked).alias("was_locked"))
    return found.where("lock is not null and not was_locked").select(
        "client", F.col("lock.seq").alias("lock_seq"), F.col("lock.ts").alias("lock_ts"), F.col("lock.tx").alias("lock_tx"))


def _disputes(journal: DataFrame) -> DataFrame:
    """Where each deposit stands whose dispute a run opened or ended."""
    changes = journal.where(F.col("type").isin(*CONTROL) & (F.col("outcome") == "applied"))
    last = changes.groupBy("client", "tx").agg(F.max_by(F.struct("type", "seq", "ref_amount"), "ok").alias("last"))
    return last.select("client", "tx", F.col("last.ref_amount").alias("amount"), F.col("last.seq").alias("disputed_seq"),
                       (F.col("last.type") == "dispute").alias("open"))


def settle_batch(new: DataFrame, batch_id: int, root: str, hold=0, lateness: dt.timedelta = DEFAULT_LATENESS) -> None:
    """Add the rows of one batch to the ledger under ``root``; with a hold, those whose time has come."""
    spark, micros, latest, late = new.sparkSession, hold_micros(hold), None, None
    state = LedgerState(spark, root)
    if state.mark is not None and batch_id <= state.mark:
        return
    beside = {}
    if micros:
        wait = lateness // dt.timedelta(microseconds=1)
        before = state.log("progress", RUN_TABLES["progress"]).agg(F.max("latest")).first()[0]
        applies = F.unix_micros("ts") + F.when(normalise_type(F.col("type")) == "withdraw", micros).otherwise(0)
        behind = F.lit(False) if before is None else applies < before - wait
        latest, late = annotate(new).agg(
            F.greatest(F.max(F.unix_micros("ts")), F.lit(before)), F.count(F.when(F.col("reason").isNull() & (F.col("seq") != MARKER_SEQ) & behind, 1))).first()
        if state.runs:
            new = new.unionByName(spark.read.schema(new.schema).parquet(f"{root}/{state.runs[-1]}/waiting"))
        waits = F.coalesce(applies >= (latest or 0) - wait, F.lit(False))
        rows = stored(_spread(new.where(F.col("seq") != MARKER_SEQ).withColumn("waits", waits)), "arrived")
        new, beside["waiting"] = rows.where("not waits").drop("waits"), rows.where("waits").drop("waits")
    else:
        new = stored(_spread(new.where(F.col("seq") != MARKER_SEQ)), "arrived")
    beside["progress"] = spark.createDataFrame([(latest, late)], RUN_TABLES["progress"])
    state.add_run(new, batch_id, beside, hold, {"counts": _counts, "locks": _locks, "disputes": _disputes})


def start_ledger(raw: DataFrame, root: str, checkpoint: str, hold=0,
                 lateness: dt.timedelta = DEFAULT_LATENESS, available_now: bool = True) -> StreamingQuery:
    """Settle continuously; the ledger is stored below ``root``."""
    if hold_micros(hold) is None:
        raise ValueError("withdrawals held to the end of input cannot be settled on a live feed")
    return _start(raw, lambda batch, batch_id: settle_batch(batch, batch_id, _runs(root), hold, lateness), checkpoint, available_now, "ledger")


def _runs(root: str) -> str:
    return f"{root}/settled"


def _log(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A batch log, which has no files yet if no batch had a row for it."""
    return spark.read.schema(f"{LOGS[table]}, batch_id long").parquet(f"{root}/{table}")


# -- current tables from the batch logs -------------------------------------------------------


def _passed(journal: DataFrame) -> DataFrame:
    """``client``, ``run`` and ``passed`` for runs with late rows: rows before ``passed`` came after their place had passed."""
    places = journal.groupBy("client", "run").agg(F.min("ok").alias("first"), F.max("ok").alias("last"))
    earlier = Window.partitionBy("client").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    return places.withColumn("passed", F.max("last").over(earlier)).where("first < passed").select("client", "run", "passed")


def accounts_view(spark: SparkSession, root: str, hold=0) -> DataFrame:
    """The current accounts, with late rows in their proper place.

    Clients with late rows are settled again from the journals, under the ``hold``
    of the stream.
    """
    state = LedgerState(spark, _runs(root))
    accounts, journal = with_totals(state.accounts()), state.journal.where(F.col("type") != OPENING)
    late = stored(_passed(journal).select("client").distinct(), "late-clients")
    if late.isEmpty():
        return accounts
    rows = journal.join(late, "client", "left_semi").select("seq", "ts", "feed_id", "client", "tx", "type", "posted")
    return accounts.join(late, "client", "left_anti").unionByName(Ledger(rows, hold).accounts)


def late_rows_count(spark: SparkSession, root: str) -> DataFrame:
    """How many rows came behind event time, or without a hold, after a row of their client with a higher ``seq``."""
    journal = LedgerState(spark, _runs(root)).journal.where(F.col("type") != OPENING)
    by_order = journal.join(_passed(journal), ["client", "run"]).where("ok < passed").agg(F.count(F.lit(1)).alias("by_order"))
    by_time = _run_log(spark, root, "progress").agg(F.sum("late").alias("by_time"))
    return by_time.crossJoin(by_order).select(F.coalesce("by_time", "by_order").alias("late_rows"))


def _run_log(spark: SparkSession, root: str, table: str) -> DataFrame:
    return LedgerState(spark, _runs(root)).log(table, RUN_TABLES[table])


def open_disputes_view(spark: SparkSession, root: str) -> DataFrame:
    last = _run_log(spark, root, "disputes").groupBy("client", "tx").agg(F.max_by(F.struct("open", "amount", "disputed_seq"), "run").alias("last"))
    return last.where("last.open").select("client", "tx", "last.amount", "last.disputed_seq")


def lock_alerts_view(spark: SparkSession, root: str) -> DataFrame:
    return _run_log(spark, root, "locks").drop("run")


def transactions_view(spark: SparkSession, root: str) -> DataFrame:
    return _log(spark, root, "transactions").drop("batch_id")


def quarantine_view(spark: SparkSession, root: str) -> DataFrame:
    return _log(spark, root, "quarantine").drop("batch_id")


def outcome_counts_view(spark: SparkSession, root: str) -> DataFrame:
    """Rows by type and outcome so far. Each batch keeps its own counts, so a retried one counts once."""
    counts = _run_log(spark, root, "counts").drop("run").unionByName(_log(spark, root, "skipped_counts").drop("batch_id"))
    return counts.groupBy("type", "outcome").agg(F.sum("rows").alias("rows"))
