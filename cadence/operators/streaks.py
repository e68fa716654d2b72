"""Runs of consecutive periods in which a habit met its target."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions import zones
from cadence.operators import buckets, rollup


def habit_streaks(config: DataFrame, habit_log: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``habit_id, current_streak, longest_streak`` as of one instant, for every habit with a valid zone and period.

    A period is met when the target is above 0 and the value reaches it, so
    only periods with logs count.  The period that holds the instant counts
    whole; later ones don't.  The current streak may end one period earlier.
    """
    rule = [F.col(c) for c in ("period", "week_start_dow", "rolling_len_days")]
    today = zones.local_date_of_valid(F.lit(as_of), F.when(F.col("zone_valid"), F.col("zone")))
    now = config.where("zone_valid").withColumn("now_start", buckets.bucket_start(today, *rule, F.col("anchor_date")))
    now = now.where("now_start is not null").withColumn("now_end", buckets.bucket_end(F.col("now_start"), *rule))
    totals = rollup.bucket_totals(rollup.logs_with_bucket(habit_log, config)).join(now, "habit_id")
    value = rollup.value_by_agg(F.col("agg"), F.col("qty_sum"), F.col("log_count"))
    met = totals.where((F.col("target_per_period") > 0) & (value >= F.col("target_per_period")) & (F.col("bucket_start") <= F.col("now_start")))
    met = met.select("habit_id", "now_start", "now_end", "bucket_start", buckets.bucket_end(F.col("bucket_start"), *rule).alias("bucket_end"))

    in_order = Window.partitionBy("habit_id").orderBy("bucket_start")
    begins = F.coalesce(F.lag("bucket_end").over(in_order) != F.col("bucket_start"), F.lit(True))
    numbered = met.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(in_order))
    runs = numbered.groupBy("habit_id", "run").agg(
        F.count("*").alias("length"), F.max("bucket_end").alias("end"), F.first("now_start").alias("now_start"), F.first("now_end").alias("now_end")
    )
    lasting = F.when(F.col("end").isin(F.col("now_start"), F.col("now_end")), F.col("length"))
    found = runs.groupBy("habit_id").agg(F.max(lasting).alias("current"), F.max("length").alias("longest"))
    return now.select("habit_id").join(found, "habit_id", "left").select(
        "habit_id",
        F.coalesce("current", F.lit(0)).cast("int").alias("current_streak"),
        F.coalesce("longest", F.lit(0)).cast("int").alias("longest_streak"),
    )
