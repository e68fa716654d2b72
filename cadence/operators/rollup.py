"""Gap-filled period rollups of logged quantities against each habit's target.

The rollup is a range join (a log belongs to the bucket whose
``[bucket_start, bucket_end)`` holds its local date) that Catalyst would run
as a nested loop.  Instead each log's bucket start is computed directly from
its local date, logs are aggregated on the equi-key
``(habit_id, bucket_start)`` with partial (map-side) aggregation, and the
bucket spine is left-joined to those totals.

Scale notes:

* Logs are bounded by a plain ``occurred_at`` range before any join, so the
  predicate reaches the Parquet scan.  The range covers whole edge buckets
  plus a day either side for zone offsets.
* The habit configuration is joined to logs on ``habit_id``.  It grows with
  users, so no broadcast is forced; AQE broadcasts it when its runtime size
  allows and otherwise runs a sort-merge join whose skewed partitions (one
  habit may hold a large share of all logs) it splits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions import zones
from cadence.operators import buckets

AGGS = ("sum", "count", "boolean")
STORED_VALUE = "decimal(12,2)"
WIDE_VALUE = "decimal(22,2)"


def effective_config(habit: DataFrame, app_user: DataFrame) -> DataFrame:
    """Each habit with its owner and the zone its periods are computed in.

    Inner join on the owner; the habit's zone wins over the user's, even when
    blank or unknown.  ``zone_valid`` flags exact IANA names.
    """
    users = app_user.select(F.col("id").alias("_uid"), F.col("tz").alias("_user_tz"))
    joined = habit.join(users, habit["user_id"] == users["_uid"], "inner")
    zone = F.coalesce(F.col("tz"), F.col("_user_tz"))
    return joined.select(
        F.col("id").alias("habit_id"),
        F.col("user_id"),
        zone.alias("zone"),
        zones.is_valid_zone(zone).alias("zone_valid"),
        "agg",
        "period",
        "target_per_period",
        "week_start_dow",
        "rolling_len_days",
        "anchor_date",
        "is_active",
    )


def spine(config: DataFrame, start_day: dt.date, end_day: dt.date, periods=buckets.PERIODS) -> DataFrame:
    """Buckets of every habit with a valid zone and one of ``periods``."""
    usable = config.where(F.col("zone_valid") & F.col("period").isin(list(periods)))
    return buckets.bucket_spine(usable, start_day, end_day)


def scan_bounds(spine_df: DataFrame) -> tuple[dt.datetime, dt.datetime] | None:
    """UTC instants that bound every log of any bucket in ``spine_df``.

    Local dates differ from UTC dates by less than a day, so the earliest
    bucket start minus a day and the latest bucket end plus a day cover all
    logs of all buckets.  One small aggregate, returned to the driver as two
    scalars.
    """
    # Buckets may be millions of days long; dates are kept within Python's range.
    lo, hi = F.greatest(F.min("bucket_start"), F.lit(dt.date(1000, 1, 1))), F.least(F.max("bucket_end"), F.lit(dt.date(9999, 1, 1)))
    row = spine_df.agg(lo.alias("lo"), hi.alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    lo = dt.datetime.combine(row["lo"] - dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
    hi = dt.datetime.combine(row["hi"] + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
    return lo, hi


def bounded_logs(habit_log: DataFrame, bounds: tuple[dt.datetime, dt.datetime] | None) -> DataFrame:
    """Logs restricted to ``[lo, hi)`` on ``occurred_at`` (pushed to the scan), and to their months if the table has a column ``month``."""
    if bounds is None:
        return habit_log.where(F.lit(False))
    lo, hi = bounds
    if "month" in habit_log.columns:
        habit_log = habit_log.where(F.col("month").between(lo.isoformat()[:7], hi.isoformat()[:7]))
    return habit_log.where((F.col("occurred_at") >= F.lit(lo)) & (F.col("occurred_at") < F.lit(hi)))


def logs_with_bucket(logs: DataFrame, config: DataFrame) -> DataFrame:
    """Each log with its habit's zone and the start of the bucket holding it."""
    cfg = config.where(F.col("zone_valid")).select(
        "habit_id", "zone", "period", "week_start_dow", "rolling_len_days", "anchor_date"
    )
    joined = logs.join(cfg, "habit_id", "inner")
    day = zones.local_date_of_valid(F.col("occurred_at"), F.col("zone"))
    start = buckets.bucket_start(
        day, F.col("period"), F.col("week_start_dow"), F.col("rolling_len_days"), F.col("anchor_date")
    )
    return joined.withColumn("bucket_start", start)


def bucket_totals(keyed_logs: DataFrame) -> DataFrame:
    """Quantity sum and log count per ``(habit_id, bucket_start)``."""
    return keyed_logs.groupBy("habit_id", "bucket_start").agg(
        F.sum("quantity").alias("qty_sum"),
        F.count(F.lit(1)).alias("log_count"),
    )


def value_by_agg(agg: Column, qty_sum: Column, log_count: Column) -> Column:
    """The bucket value for aggregate kind ``agg``, wide enough for any sum; empty buckets give 0."""
    total = F.coalesce(qty_sum, F.lit(0))
    n = F.coalesce(log_count, F.lit(0))
    value = (
        F.when(agg == "sum", total)
        .when(agg == "count", n)
        .when(agg == "boolean", F.when(n > 0, F.lit(1)).otherwise(F.lit(0)))
    )
    return value.cast(WIDE_VALUE)


def progress_ratio(value: Column, target: Column) -> Column:
    """``value / target`` as double, uncapped, NULL when the target is 0."""
    return F.when(target != 0, value.cast("double") / target.cast("double"))


def rollup(config: DataFrame, habit_log: DataFrame, start_day: dt.date, end_day: dt.date, aggs=AGGS, value_type: str = STORED_VALUE) -> DataFrame:
    """Gap-filled buckets with value, target and progress for every habit.

    Output: ``habit_id, bucket_start, bucket_end`` (local wall times),
    ``value``, ``target_per_period, progress_ratio double``.  A value that
    ``value_type`` can't hold is NULL.
    """
    cfg = config.where(F.col("agg").isin(list(aggs)))
    grid = spine(cfg, start_day, end_day)
    bounds = scan_bounds(grid)
    keyed = logs_with_bucket(bounded_logs(habit_log, bounds), cfg)
    totals = bucket_totals(keyed)
    joined = grid.join(totals, ["habit_id", "bucket_start"], "left")
    value = value_by_agg(F.col("agg"), F.col("qty_sum"), F.col("log_count")).try_cast(value_type)
    return joined.select(
        "habit_id",
        buckets.as_wall_time(F.col("bucket_start")).alias("bucket_start"),
        buckets.as_wall_time(F.col("bucket_end")).alias("bucket_end"),
        value.alias("value"),
        "target_per_period",
        progress_ratio(value, F.col("target_per_period")).alias("progress_ratio"),
    )


def bucket_log_pairs(config: DataFrame, habit_log: DataFrame, start_day: dt.date, end_day: dt.date) -> DataFrame:
    """Every bucket paired with each of its logs; empty buckets once with NULLs."""
    grid = spine(config, start_day, end_day)
    bounds = scan_bounds(grid)
    keyed = logs_with_bucket(bounded_logs(habit_log, bounds), config).select(
        "habit_id", "bucket_start", F.col("id").alias("log_id"), "quantity"
    )
    joined = grid.join(keyed, ["habit_id", "bucket_start"], "left")
    return joined.select(
        "habit_id",
        buckets.as_wall_time(F.col("bucket_start")).alias("bucket_start"),
        buckets.as_wall_time(F.col("bucket_end")).alias("bucket_end"),
        "log_id",
        "quantity",
    )
