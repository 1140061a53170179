"""Streaming jobs over rows that land as Parquet files.

Each job reads a landing folder with Structured Streaming's file source,
keeps its progress and operator state in a checkpoint folder, and writes
every micro-batch to its own ``batch=<id>`` folder through ``foreachBatch``.
A batch that is replayed after a restart overwrites its own folder, so each
batch lands exactly once.  Tables are merge-on-read: the reader keeps, per
key, the row of the latest batch.

Operator state (the best state per loan, the latest reserve version per
loan-month, the seen-row fingerprints) lives in the state store, so late
rows update earlier results without rereading history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.functions import ordering, rules
from loanbook.operators.topn import first_per_group
from loanbook.plans import quality
from loanbook.sources import fs
from loanbook.sources.schemas import LOAN_STATES, RESERVES
from loanbook.operators.temporal import STATE_COLUMNS


def read_landing(spark: SparkSession, landing: str, schema: T.StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``landing``; a micro-batch takes all new files or at most ``files_per_batch``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _batch_writer(table: str, columns: list[str],
                  finish: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        finish(batch).select(*columns).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
    return write


def _start(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _run(query_builder, checkpoint: str, available_now: bool = True):
    query = _start(query_builder, checkpoint, available_now)
    if available_now:
        query.awaitTermination()
    return query


def _read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    if not fs.list_dirs(spark, table):
        return spark.createDataFrame([], schema + ", batch bigint")
    return spark.read.schema(schema + ", batch bigint").parquet(table)


# --------------------------------------------------------------------------- current state
CURRENT_STATE_SCHEMA = ("loan_key bigint, loan_id bigint, valid_from date, valid_to date, "
                        "principal decimal(18,2), interest decimal(18,2), dpd int, principal_dpd int, "
                        "loaded_at timestamp")


def current_state_stream(states: DataFrame) -> DataFrame:
    """Per loan, the first state in state order among all rows seen so far
    (a streaming aggregate whose state is one row per loan)."""
    payload = [c for c in STATE_COLUMNS if c != "loan_key"]
    # As columns, not names: checkpoints hold the rows in this form.
    order = [F.col(o) if isinstance(o, str) else o for o in ordering.state_order()]
    return first_per_group(states, ["loan_key"], order, payload)


def run_current_state(spark: SparkSession, landing: str, table: str, checkpoint: str,
                      available_now: bool = True, files_per_batch: int | None = None):
    stream = current_state_stream(read_landing(spark, landing, LOAN_STATES, files_per_batch))
    builder = stream.writeStream.outputMode("update").foreachBatch(_batch_writer(table, STATE_COLUMNS))
    return _run(builder, checkpoint, available_now)


def read_current_state(spark: SparkSession, table: str) -> DataFrame:
    """The upserted table: for each loan, its row from the latest batch."""
    rows = _read_batches(spark, table, CURRENT_STATE_SCHEMA)
    return first_per_group(rows, ["loan_key"], [F.col("batch")], STATE_COLUMNS[1:])


# --------------------------------------------------------------------------- overdue starts
def overdue_starts_stream(states: DataFrame) -> DataFrame:
    """Running counts per start day and loan; every late row counts."""
    return states.where(F.col("valid_from").isNotNull()).groupBy(F.col("valid_from").alias("day"), "loan_key").agg(
        F.count(F.lit(1)).alias("states"),
        F.count(F.when(F.col("dpd") > 0, F.lit(1))).alias("overdue_states"))


OVERDUE_SCHEMA = "day date, branch_id int, loan_key bigint, states bigint, overdue_states bigint"


def run_overdue_starts(spark: SparkSession, landing: str, loans: DataFrame, table: str, checkpoint: str,
                       available_now: bool = True, files_per_batch: int | None = None):
    """Counts with their loan's branch; unknown loans drop out.

    States are counted before they meet the loans, so a loan that is restated
    all the time joins with one row per day.
    """
    stream = overdue_starts_stream(read_landing(spark, landing, LOAN_STATES, files_per_batch))
    cols = ["day", "branch_id", "loan_key", "states", "overdue_states"]
    branch = loans.select("loan_key", "branch_id")
    builder = stream.writeStream.outputMode("update").foreachBatch(
        _batch_writer(table, cols, lambda batch: batch.join(branch, "loan_key")))
    return _run(builder, checkpoint, available_now)


def read_overdue_starts(spark: SparkSession, table: str) -> DataFrame:
    """Daily counts per branch from the latest running count of each (day, branch, loan)."""
    rows = _read_batches(spark, table, OVERDUE_SCHEMA)
    latest = first_per_group(rows, ["day", "branch_id", "loan_key"], [F.col("batch")],
                             ["states", "overdue_states"])
    return latest.groupBy("day", "branch_id").agg(
        F.sum("states").cast("bigint").alias("states"),
        F.sum("overdue_states").cast("bigint").alias("overdue_states"),
        F.count(F.when(F.col("overdue_states") > 0, F.lit(1))).alias("overdue_loans"))


# --------------------------------------------------------------------------- reserve totals
def reserve_versions_stream(reserves: DataFrame) -> DataFrame:
    """Latest version per loan and month end.

    Only amounts are totalled, and the version order ranks load time, then
    principal, then interest first, so a ``max`` over those three picks the
    same amounts as the full tie-break order.
    """
    best = F.max(F.struct("loaded_at", "principal_reserve", "interest_reserve")).alias("_v")
    return reserves.groupBy("loan_key", "reserve_date").agg(best).select(
        "loan_key", "reserve_date", F.col("_v.principal_reserve").alias("principal_reserve"),
        F.col("_v.interest_reserve").alias("interest_reserve"))


RESERVE_VERSION_SCHEMA = ("loan_key bigint, reserve_date date, principal_reserve decimal(18,2), "
                          "interest_reserve decimal(18,2)")


def run_reserve_totals(spark: SparkSession, landing: str, table: str, checkpoint: str,
                       available_now: bool = True, files_per_batch: int | None = None):
    stream = reserve_versions_stream(read_landing(spark, landing, RESERVES, files_per_batch))
    cols = ["loan_key", "reserve_date", "principal_reserve", "interest_reserve"]
    builder = stream.writeStream.outputMode("update").foreachBatch(_batch_writer(table, cols))
    return _run(builder, checkpoint, available_now)


def read_reserve_totals(spark: SparkSession, table: str) -> DataFrame:
    """Totals per month end; a recalculated version replaces (retracts) the earlier one."""
    rows = _read_batches(spark, table, RESERVE_VERSION_SCHEMA)
    latest = first_per_group(rows, ["loan_key", "reserve_date"], [F.col("batch")],
                             ["principal_reserve", "interest_reserve"])
    return latest.groupBy("reserve_date").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("principal_reserve").cast("decimal(28,2)").alias("principal_reserve"),
        F.sum("interest_reserve").cast("decimal(28,2)").alias("interest_reserve"))


# --------------------------------------------------------------------------- state ingest
def _fingerprint(columns: list[str]):
    """SHA-256 of a row's values: the dedup state keeps 32 bytes per row.

    JSON text cuts times to milliseconds, so the load time enters as whole
    microseconds; null fields are left out of it, names tell the rest apart.
    """
    exact = [F.unix_micros(c).alias(c) if c == "loaded_at" else F.col(c) for c in columns]
    return F.sha2(F.to_json(F.struct(*exact)), 256)


def run_state_ingest(spark: SparkSession, landing: str, loans: DataFrame, clean_table: str,
                     quarantine_table: str, checkpoint: str, available_now: bool = True, files_per_batch: int | None = None):
    """Two concurrent queries over the same landing folder: valid rows,
    deduplicated across batches and restarts, to the clean table; rule
    breakers with their reasons to the quarantine table."""
    cols = STATE_COLUMNS
    clean_src = read_landing(spark, landing, LOAN_STATES, files_per_batch)
    clean, _ = quality.validate_loan_states(clean_src, loans)
    deduped = clean.withColumn("_fp", _fingerprint(cols)).dropDuplicates(["_fp"]).select(*cols)
    q1 = _start(deduped.writeStream.outputMode("append").foreachBatch(_batch_writer(clean_table, cols)),
                f"{checkpoint}/clean", available_now)
    bad_src = read_landing(spark, landing, LOAN_STATES, files_per_batch)
    _, bad = quality.validate_loan_states(bad_src, loans)
    q2 = _start(bad.writeStream.outputMode("append").foreachBatch(_batch_writer(quarantine_table, cols + ["reason"])),
                f"{checkpoint}/quarantine", available_now)
    if available_now:
        q1.awaitTermination()
        q2.awaitTermination()
    return q1, q2


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    return _read_batches(spark, table, CURRENT_STATE_SCHEMA).select(*STATE_COLUMNS)


# --------------------------------------------------------------------------- first payments
WATCH_SCHEMA = "loan_key bigint, outcome string, reported_at timestamp, clock timestamp"


def first_payment_reports(batch: DataFrame, due: DataFrame, since: dt.datetime | None, days: int) -> DataFrame:
    """What one batch of states tells about first payments.

    Loans with an overdue state in the ``days`` after their first due date are
    reported as defaults.  ``since`` is the latest load time of earlier batches;
    loans whose days ended between then and this batch's latest load time are
    reported as passed.  One row without a loan keeps that load time.
    """
    deadline = F.date_add("first_due_date", days)
    starts = (batch.where((F.col("dpd") > 0) & F.col("valid_from").isNotNull())
              .groupBy("loan_key", "valid_from").agg(F.min("loaded_at").alias("reported_at")))
    late = starts.join(due, "loan_key").where((F.col("valid_from") > F.col("first_due_date")) & (F.col("valid_from") <= deadline))
    defaults = late.groupBy("loan_key").agg(F.lit("default").alias("outcome"), F.min("reported_at").alias("reported_at"))
    clock = batch.agg(F.max("loaded_at").alias("clock")).where(F.col("clock").isNotNull())
    now = clock.first()
    if now is None:
        return defaults.withColumn("clock", F.lit(None).cast("timestamp"))
    over = deadline < rules.utc_date(F.lit(now.clock))
    if since is not None:
        over = over & (deadline >= rules.utc_date(F.lit(since)))
    passed = due.where(over).select("loan_key", F.lit("passed").alias("outcome"))
    return (defaults.unionByName(passed, allowMissingColumns=True)
            .unionByName(batch.sparkSession.createDataFrame([now], "clock timestamp"), allowMissingColumns=True))


def run_first_payment_watch(spark: SparkSession, landing: str, due: DataFrame, table: str, checkpoint: str, days: int = 15,
                            available_now: bool = True, files_per_batch: int | None = None):
    """Report first payments as states land; ``due`` has ``loan_key`` and ``first_due_date``.

    Reports only depend on their own batch and on the load times kept with
    earlier ones, so the job holds no operator state and a batch that is
    repeated after a stop writes the same reports again.
    """
    due = due.select("loan_key", "first_due_date")

    def write(batch: DataFrame, batch_id: int) -> None:
        earlier = _read_batches(spark, table, WATCH_SCHEMA).where(F.col("batch") < batch_id)
        since = earlier.agg(F.max("clock").alias("clock")).first().clock
        first_payment_reports(batch, due, since, days).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    return _run(read_landing(spark, landing, LOAN_STATES, files_per_batch).writeStream.foreachBatch(write), checkpoint, available_now)


def read_first_payment_watch(spark: SparkSession, table: str, due: DataFrame, as_of: dt.date, days: int = 15) -> DataFrame:
    """Every loan of ``due`` with its outcome: 'default', 'passed' or 'open'.

    A default stands whatever else was reported, with the earliest load time
    that shows it.  ``as_of`` is the last day for which all states have landed;
    loans whose days ended by then have passed even if no later row reported it.
    """
    reports = _read_batches(spark, table, WATCH_SCHEMA).where(F.col("loan_key").isNotNull())
    told = reports.groupBy("loan_key").agg(F.min("outcome").alias("told"), F.min("reported_at").alias("reported_at"))  # 'default' < 'passed'
    outcome = F.coalesce("told", F.when(F.date_add("first_due_date", days) <= F.lit(as_of), "passed"), F.lit("open"))
    return due.join(told, "loan_key", "left").withColumn("outcome", outcome).drop("told")
