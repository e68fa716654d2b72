"""Structured Streaming versions of the ingestion and change jobs.

Each job reads its raw input folder with ``readStream`` (explicit schema,
bounded bytes per trigger) and hands every micro-batch to the same batch
code the batch jobs use, through ``foreachBatch`` and an exactly-once
``BatchSink``.  Progress lives in a checkpoint folder next to the outputs,
so a stopped query restarts where it left off and a replayed batch is not
applied twice.  No watermark is used: back-dated logs and late requests are
ordinary input and are never dropped for lateness.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.operators import access_log, changes, ingest, rollup
from cadence.plans.rollups import DEFAULT_END, DEFAULT_START, local_day
from cadence.session import configure, new_output_dir
from cadence.sources import schemas
from cadence.sources.tables import Tables, table_path
from cadence.streaming.sink import BatchSink

# Every micro-batch looks up stored tables, whatever its size.  So waiting files are taken
# together up to this size, and the lookups grow with the bytes that arrive, not with the files.
BYTES_PER_TRIGGER = 1 << 30


def _source(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None) -> DataFrame:
    """The files at ``path`` as a stream, in micro-batches of so many files, or else of ``BYTES_PER_TRIGGER``."""
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BYTES_PER_TRIGGER)
    return spark.readStream.schema(schema).option(*limit).parquet(path)


def _run(stream: DataFrame, handler, checkpoint: str, name: str) -> None:
    """Run ``handler`` over every available micro-batch, then stop."""
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _input_path(root: str, name: str, source: str | None) -> str:
    """The folder to stream from; a stored table is matched with a one-name glob.

    The file source needs a folder or a glob; ``{name.parquet}`` matches the
    table whether it is stored as one file or as a folder of files.
    """
    return source or os.path.join(root, "{" + os.path.basename(table_path(root, name)) + "}")


# ----------------------------------------------------------- log submissions


def stream_append_logs(
    spark: SparkSession,
    root: str,
    output: str | None = None,
    source: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Validate and append log submissions as they arrive; returns all outcomes so far.

    ``source`` is the folder the submissions arrive in (the stored
    ``log_submission`` table by default); ``output`` holds the ledger and the
    stream's checkpoint, and running again with the same ``output`` resumes.
    """
    configure(spark)
    tables = Tables(spark, root)
    out = output or new_output_dir(spark, "stream_append_logs")
    ledger = ingest.LogAppendLedger(spark, out, tables.habit_log)
    users, habits = tables.app_user, tables.habit

    def handle(batch: DataFrame, batch_id: int) -> None:
        ledger.append(str(batch_id), batch, users, habits)

    stream = _source(spark, _input_path(root, "log_submission", source), schemas.LOG_SUBMISSION, files_per_trigger)
    _run(stream, handle, os.path.join(out, "_checkpoint"), "append_logs")
    return ledger.results().select(*ingest.RESULT_COLUMNS)


# ------------------------------------------------------------ access log

REPORT_SCHEMA_COLUMNS = access_log.REPORT_COLUMNS


def stream_access_log(
    spark: SparkSession,
    root: str,
    output: str | None = None,
    source: str | None = None,
    files_per_trigger: int | None = None,
    min_level: str = "debug",
) -> DataFrame:
    """Classify, redact, attribute and write request records as they arrive.

    Each micro-batch writes its report rows and JSON lines once; the result
    is every written row, one per record id.
    """
    configure(spark)
    tables = Tables(spark, root)
    out = output or new_output_dir(spark, "stream_access_log")
    sink = BatchSink(spark, out)
    sessions, users = tables.user_sessions, tables.app_user
    schema = access_log.report(tables.request_record.limit(0), sessions, users).schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        key = str(batch_id)
        if not sink.is_committed(key):
            attempt = sink.attempt(key)
            attempt.write("report", access_log.report(batch, sessions, users))
            attempt.commit()
        # Lines follow the commit, so a batch that is run again has the same rows and writes them once.
        if not sink.has_text("lines", key):
            rows = sink.read("report", schema, keep_batch=True).where(F.col("batch") == key)
            sink.write_text("lines", key, access_log.log_lines(rows, min_level).select("line"))

    stream = _source(spark, _input_path(root, "request_record", source), schemas.REQUEST_RECORD, files_per_trigger)
    _run(stream, handle, os.path.join(out, "_checkpoint"), "access_log")
    written = sink.read("report", schema)
    return written.dropDuplicates(["record_id"]).select(*REPORT_SCHEMA_COLUMNS)


# ------------------------------------------------------------ log changes

# Rows of changes.resolve_log_changes.
RESOLVED_SCHEMA = changes.LOG_FOLD_SCHEMA


class LogChangeState:
    """The log table maintained under a stream of edits and deletes.

    Changes may arrive in any order, while they apply in the order of their
    ids.  So every change is kept in a journal, and each log that a batch
    touches is resolved again from its stored row and all of its changes so
    far.  The stored table is never rewritten: the current table is the stored
    one, with the newest resolution of each touched log in its place.
    """

    def __init__(self, spark: SparkSession, root: str, base_log: DataFrame):
        self.sink = BatchSink(spark, root)
        self.base_log = base_log

    def _newest(self, kind: str, key: str) -> DataFrame:
        """The newest resolution of each change or log."""
        rows = self.sink.read("resolved", RESOLVED_SCHEMA, keep_batch=True).where(F.col("kind") == kind)
        fields = [c for c in RESOLVED_SCHEMA.fieldNames() if c != key]
        latest = rows.groupBy(key).agg(F.max_by(F.struct(*fields), F.col("batch").cast("bigint")).alias("_s"))
        return latest.select(key, "_s.*")

    def outcomes(self) -> DataFrame:
        return self._newest("outcome", "change_id").select("change_id", "log_id", "action", "outcome")

    def current_log(self) -> DataFrame:
        touched = self._newest("final", "log_id").withColumnRenamed("log_id", "id")
        kept = touched.where("exists").select(*schemas.HABIT_LOG.fieldNames())
        return self.base_log.join(touched.select("id"), "id", "left_anti").unionByName(kept)

    def apply(self, batch: str, change_rows: DataFrame, habit: DataFrame) -> None:
        """Apply one batch of changes once."""
        if self.sink.is_committed(batch):
            return
        journal = self.sink.read("journal", schemas.LOG_CHANGE)
        attempt = self.sink.attempt(batch)
        fresh = attempt.write("journal", change_rows.dropDuplicates(["change_id"]))
        touched = fresh.select("log_id").distinct()
        known = journal.join(touched, "log_id", "left_semi").unionByName(fresh)
        attempt.write("resolved", changes.resolve_log_changes(known, self.base_log, habit))
        attempt.commit()

    def touched(self, batch: str) -> DataFrame:
        """Habit and time of every log that a committed batch touched: as stored, and as of each batch so far."""
        states = self.sink.read("resolved", RESOLVED_SCHEMA, keep_batch=True).where("kind = 'final'")
        ids = states.where(F.col("batch") == batch).select("log_id").distinct()
        stored = self.base_log.join(ids.withColumnRenamed("log_id", "id"), "id", "left_semi")
        after = states.join(ids, "log_id", "left_semi").withColumnRenamed("log_id", "id")
        cols = ["id", "habit_id", "occurred_at"]
        return stored.select(*cols).unionByName(after.select(*cols)).where(F.col("habit_id").isNotNull())


def stream_apply_log_changes(
    spark: SparkSession,
    root: str,
    output: str | None = None,
    source: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply the log change feed as an upsert and delete stream; returns the outcome of every change so far.

    Once the feed is drained, outcomes and logs are those of the batch job, in
    whatever order the changes arrived.
    """
    configure(spark)
    tables = Tables(spark, root)
    out = output or new_output_dir(spark, "stream_apply_log_changes")
    state = LogChangeState(spark, out, tables.habit_log)
    habits = tables.habit

    def handle(batch: DataFrame, batch_id: int) -> None:
        state.apply(str(batch_id), batch, habits)

    stream = _source(spark, _input_path(root, "log_change", source), schemas.LOG_CHANGE, files_per_trigger)
    _run(stream, handle, os.path.join(out, "_checkpoint"), "apply_log_changes")
    return state.outcomes()


# ------------------------------------------------------------ rollup

ROLLUP_SCHEMA = T.StructType(
    [
        T.StructField("habit_id", T.LongType()),
        T.StructField("bucket_start", T.TimestampNTZType()),
        T.StructField("bucket_end", T.TimestampNTZType()),
        T.StructField("value", T.DecimalType(12, 2)),
        T.StructField("target_per_period", T.DecimalType(12, 2)),
        T.StructField("progress_ratio", T.DoubleType()),
    ]
)


class MaintainedRollup:
    """A written rollup table kept current by recomputing touched buckets."""

    def __init__(self, spark: SparkSession, root: str, config: DataFrame, start_day: dt.date, end_day: dt.date):
        self.spark = spark
        self.sink = BatchSink(spark, root)
        self.config = config
        self.start_day = start_day
        self.end_day = end_day

    def initialise(self, habit_log: DataFrame) -> None:
        """Write the rollup over the stored logs, unless a previous run did."""
        if not self.sink.is_committed("base"):
            attempt = self.sink.attempt("base")
            attempt.write("rollup_base", rollup.rollup(self.config, habit_log, self.start_day, self.end_day))
            attempt.commit()

    def base(self) -> DataFrame:
        return self.sink.read("rollup_base", ROLLUP_SCHEMA)

    def current(self) -> DataFrame:
        rows = self.sink.read("buckets", ROLLUP_SCHEMA, keep_batch=True).withColumn("_v", F.col("batch").cast("bigint"))
        fields = [c for c in ROLLUP_SCHEMA.fieldNames() if c not in ("habit_id", "bucket_start")]
        latest = rows.groupBy("habit_id", "bucket_start").agg(F.max_by(F.struct(*fields), "_v").alias("_s"))
        newest = latest.select("habit_id", "bucket_start", *[F.col(f"_s.{c}").alias(c) for c in fields])
        return self.base().join(newest.select("habit_id", "bucket_start"), ["habit_id", "bucket_start"], "left_anti").unionByName(newest)

    def refresh(self, batch: str, touched_logs: DataFrame, current_log: DataFrame) -> None:
        """Recompute the buckets that held a touched log before or after the batch."""
        if self.sink.is_committed(batch):
            return
        keyed = rollup.logs_with_bucket(touched_logs, self.config).select(
            "habit_id", F.col("bucket_start").cast("timestamp_ntz").alias("bucket_start")
        ).distinct()
        grid = self.base().join(keyed, ["habit_id", "bucket_start"], "left_semi")
        habits = keyed.select("habit_id").distinct()
        # Only logs inside the touched buckets' time span are read.
        bounds = rollup.scan_bounds(
            grid.select(F.to_date("bucket_start").alias("bucket_start"), F.to_date("bucket_end").alias("bucket_end"))
        )
        logs = rollup.bounded_logs(current_log, bounds).join(habits, "habit_id", "left_semi")
        totals = rollup.bucket_totals(rollup.logs_with_bucket(logs, self.config)).withColumn(
            "bucket_start", F.col("bucket_start").cast("timestamp_ntz")
        )
        agg = self.config.select("habit_id", "agg")
        joined = grid.drop("value", "progress_ratio").join(totals, ["habit_id", "bucket_start"], "left").join(agg, "habit_id", "left")
        value = rollup.value_by_agg(F.col("agg"), F.col("qty_sum"), F.col("log_count")).try_cast(rollup.STORED_VALUE)
        fresh = joined.select(
            "habit_id", "bucket_start", "bucket_end", value.alias("value"), "target_per_period",
            rollup.progress_ratio(value, F.col("target_per_period")).alias("progress_ratio"),
        )
        attempt = self.sink.attempt(batch)
        attempt.write("buckets", fresh)
        attempt.commit()


def stream_rollup(
    spark: SparkSession,
    root: str,
    output: str | None = None,
    source: str | None = None,
    files_per_trigger: int | None = None,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """Keep the period rollup current while log edits and deletes stream in.

    The rollup is first written over the stored logs; each micro-batch of
    changes is applied to the maintained log table and only the buckets a
    touched log left or entered are recomputed.  Returns the current rollup.
    """
    configure(spark)
    tables = Tables(spark, root)
    out = output or new_output_dir(spark, "stream_rollup")
    config = rollup.effective_config(tables.habit, tables.app_user)
    maintained = MaintainedRollup(spark, os.path.join(out, "rollup"), config, local_day(start), local_day(end))
    maintained.initialise(tables.habit_log)
    state = LogChangeState(spark, os.path.join(out, "logs"), tables.habit_log)
    habits = tables.habit

    def handle(batch: DataFrame, batch_id: int) -> None:
        key = str(batch_id)
        state.apply(key, batch, habits)
        # Both steps skip work already committed, so a replayed batch only
        # finishes what its earlier attempt left undone.
        maintained.refresh(key, state.touched(key), state.current_log())

    stream = _source(spark, _input_path(root, "log_change", source), schemas.LOG_CHANGE, files_per_trigger)
    _run(stream, handle, os.path.join(out, "_checkpoint"), "rollup")
    return maintained.current()
