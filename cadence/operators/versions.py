"""Past periods judged by the settings of their day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions import zones
from cadence.operators import buckets, rollup

RULE = ("period", "week_start_dow", "rolling_len_days", "anchor_date")


def in_force(history: DataFrame, app_user: DataFrame) -> DataFrame:
    """Versions with a valid zone, and the instants from ``since`` to before ``until`` at which each is the newest one.

    A later version takes over at its ``valid_from`` even if times run
    backwards, so a version ends where any later one begins.  Version 1 also
    stands for the time before it.
    """
    later = Window.partitionBy("habit_id").orderBy("version").rowsBetween(1, Window.unboundedFollowing)
    users = app_user.select(F.col("id").alias("user_id"), F.col("tz").alias("_user_tz"))
    spans = history.withColumn("until", F.min("valid_from").over(later)).withColumn("since", F.when(F.col("version") > 1, F.col("valid_from")))
    spans = spans.where("since is null or until is null or since < until").join(users, "user_id")
    spans = spans.withColumn("zone", F.coalesce("tz", "_user_tz")).where(zones.is_valid_zone(F.col("zone")))
    return spans.select("habit_id", "version", "since", "until", "zone", "agg", "target_per_period", *RULE)


def progress_by_version(versions: DataFrame, habit_log: DataFrame) -> DataFrame:
    """How many of its periods each version judges, and how many of them met its target.

    A version judges those of its periods that began while it was in force,
    from the one that holds the habit's first log to the one that holds its
    last.  ``versions`` are those of ``in_force``.
    """
    rule = [F.col(c) for c in RULE]
    spans = habit_log.groupBy("habit_id").agg(F.min("occurred_at").alias("first"), F.max("occurred_at").alias("last"))

    def day(instant: str):
        return zones.local_date_of_valid(F.col(instant), F.col("zone"))

    bounded = versions.join(spans, "habit_id").withColumn("_from", F.greatest(day("first"), day("since"))).withColumn("_to", F.least(day("last"), day("until")))
    grid = buckets.bucket_spine(bounded, F.col("_from"), F.col("_to"))
    begins = zones.instant_of_local(F.col("bucket_start"), F.col("zone"))
    judged = (F.col("since").isNull() | (begins >= F.col("since"))) & (F.col("until").isNull() | (begins < F.col("until")))
    grid = grid.where(judged).select("habit_id", "version", "bucket_start", "agg", "target_per_period")

    # A log can only lie in a period that began before the next version; the period may be as long as its rule says.
    length = F.when(F.col("period") == "monthly", 31).otherwise(buckets.period_days(*rule[:3]))
    reach = versions.withColumn("_end", F.unix_date(day("until")) + length.cast("bigint") + 1)
    logs = habit_log.select("habit_id", "occurred_at", "quantity").join(reach, "habit_id")
    logs = logs.where("since is null or occurred_at >= since").where(F.col("_end").isNull() | (F.unix_date(F.to_date("occurred_at")) <= F.col("_end")))
    totals = logs.groupBy("habit_id", "version", buckets.bucket_start(day("occurred_at"), *rule).alias("bucket_start")).agg(
        F.sum("quantity").alias("qty_sum"), F.count("*").alias("log_count")
    )
    value = rollup.value_by_agg(F.col("agg"), F.col("qty_sum"), F.col("log_count"))
    met = (F.col("target_per_period") > 0) & (value >= F.col("target_per_period"))
    found = grid.join(totals, ["habit_id", "version", "bucket_start"], "left").groupBy("habit_id", "version")
    found = found.agg(F.count("*").alias("periods"), F.count_if(met).alias("periods_met"))
    return found.withColumn("met_share", F.col("periods_met") / F.col("periods"))
