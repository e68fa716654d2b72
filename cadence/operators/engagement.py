"""What users get to see of their weeks, and how many of them stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions import zones
from cadence.operators import buckets, rollup

RULE = ("period", "week_start_dow", "rolling_len_days", "anchor_date")
# Months of one bitmap.
MONTHS = 64


def owner_config(habit: DataFrame, app_user: DataFrame) -> DataFrame:
    """Active habits whose owner has a valid zone, on the owner's calendar whatever the habit's own zone."""
    users = app_user.select(F.col("id").alias("user_id"), "email", F.col("tz").alias("_tz"))
    mine = habit.where("is_active").drop("tz").join(users, "user_id").where(zones.is_valid_zone(F.col("_tz")))
    return mine.select(F.col("id").alias("habit_id"), "user_id", "email", "name", F.col("_tz").alias("zone"), "agg", "target_per_period", *RULE)


def daily_logs(config: DataFrame, habit_log: DataFrame) -> DataFrame:
    """Sum and number of each habit's logs by local day."""
    logs = habit_log.join(config.select("habit_id", "zone"), "habit_id")
    day = zones.local_date_of_valid(F.col("occurred_at"), F.col("zone"))
    return logs.groupBy("habit_id", day.alias("day")).agg(F.sum("quantity").alias("qty_sum"), F.count("*").alias("log_count"))


def _monday(day: Column) -> Column:
    return F.trunc(day, "week")


def _period_number(day: Column) -> Column:
    """Number of the period that holds ``day``, counted from any fixed one."""
    days = F.floor(F.datediff(day, buckets.period_origin(*map(F.col, ("period", "week_start_dow", "anchor_date")))) / buckets.period_days(*map(F.col, RULE[:3])))
    return F.when(F.col("period") == "monthly", 12 * F.year(day) + F.month(day)).otherwise(days)


def weekly_digest(config: DataFrame, daily: DataFrame) -> DataFrame:
    """One row for each of a user's habits in every week in which any of them was logged.

    Two grids are laid over the logs: weeks from Monday to Sunday, and each
    habit's own periods.  A period belongs to the week of its last day.  The
    period that holds the Sunday may be unfinished; its value is that of its
    logs up to then.
    """
    rule = [F.col(c) for c in RULE]
    logged = daily.join(config, "habit_id").withColumn("week_start", _monday(F.col("day"))).withColumn("bucket_start", buckets.bucket_start(F.col("day"), *rule))
    weeks = logged.select("user_id", "week_start").distinct()
    grid = weeks.join(config, "user_id").withColumn("bucket_start", buckets.bucket_start(F.date_add("week_start", 6), *rule))
    grid = grid.withColumn("periods_ended", _period_number(F.date_add("week_start", 7)) - _period_number(F.col("week_start")))

    sums = [F.sum("qty_sum").alias("qty_sum"), F.sum("log_count").alias("log_count")]
    totals = logged.groupBy("habit_id", "week_start").agg(F.sum("qty_sum").alias("total"))

    whole = logged.where("target_per_period > 0").groupBy("habit_id", "bucket_start", "agg", "target_per_period", *RULE[:3]).agg(*sums)
    value = rollup.value_by_agg(F.col("agg"), F.col("qty_sum"), F.col("log_count"))
    last_day = F.date_sub(buckets.bucket_end(F.col("bucket_start"), *rule[:3]), 1)
    met = whole.where(F.col("bucket_start").isNotNull() & (value >= F.col("target_per_period")))
    met = met.groupBy("habit_id", _monday(last_day).alias("week_start")).agg(F.count("*").alias("periods_met"))

    # Weeks of the grid take part with nothing, so that each of them finds the running value of its period.
    # Only their rows are joined, on the keys of the other joins, so that the wide rows of the grid are dealt once.
    parts = logged.select("habit_id", "bucket_start", "week_start", "qty_sum", "log_count", F.lit(False).alias("in_grid"))
    nothing = F.lit(0).cast("decimal(22,2)").alias("qty_sum"), F.lit(0).cast("bigint").alias("log_count")
    empty = grid.select("habit_id", "bucket_start", "week_start", *nothing, F.lit(True).alias("in_grid"))
    so_far = Window.partitionBy("habit_id", "bucket_start").orderBy("week_start")
    running = parts.unionByName(empty).groupBy("habit_id", "bucket_start", "week_start").agg(*sums, F.max("in_grid").alias("in_grid"))
    running = running.select("habit_id", F.col("bucket_start").alias("running_start"), "week_start", "in_grid", *[F.sum(c).over(so_far).alias(c) for c in ("qty_sum", "log_count")])

    found = grid.join(totals, ["habit_id", "week_start"], "left").join(met, ["habit_id", "week_start"], "left")
    found = found.join(running.where("in_grid"), ["habit_id", "week_start"], "left").where("running_start <=> bucket_start")
    ratio = rollup.progress_ratio(value, F.col("target_per_period"))
    return found.select(
        "user_id",
        "week_start",
        "habit_id",
        "email",
        "name",
        F.coalesce("total", F.lit(0)).cast("decimal(22,2)").alias("total"),
        F.coalesce("periods_ended", F.lit(0)).cast("int").alias("periods_ended"),
        F.coalesce("periods_met", F.lit(0)).cast("int").alias("periods_met"),
        F.when(F.col("bucket_start").isNotNull(), ratio).alias("progress_ratio"),
    )


def _month_number(instant: Column) -> Column:
    return 12 * F.year(instant) + F.month(instant) - 1


def user_retention(app_user: DataFrame, habit: DataFrame, habit_log: DataFrame) -> DataFrame:
    """How many of each month's new users logged anything in that month and each later one.

    Months are those of UTC.  Logs are first reduced to one bitmap of active
    months for each habit, then for each user.  The numbers of all months come
    from these, so only bitmaps are joined.
    """
    month = _month_number(F.col("occurred_at"))
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), month % MONTHS)).alias("active")
    by_habit = habit_log.where("occurred_at is not null").groupBy("habit_id", F.floor(month / MONTHS).alias("era")).agg(bits)
    owners = habit.select(F.col("id").alias("habit_id"), F.col("user_id").alias("id"))
    by_user = by_habit.join(owners, "habit_id").groupBy("id", "era").agg(F.bit_or("active").alias("active"))
    users = app_user.select("id", _month_number(F.col("created_at")).alias("cohort"))
    months = F.filter(F.sequence(F.lit(0), F.lit(MONTHS - 1)), lambda k: F.call_function("getbit", F.col("active"), k) == 1)
    seen = by_user.join(users, "id").select("cohort", "era", F.explode(months).alias("month")).withColumn("month", MONTHS * F.col("era") + F.col("month"))
    seen = seen.where("month >= cohort").groupBy("cohort", "month").agg(F.count("*").alias("active_users"))

    cohorts = users.groupBy("cohort").agg(F.count("*").alias("cohort_users"))
    last = seen.agg(F.max("month").alias("last"))
    grid = cohorts.join(F.broadcast(last), F.col("cohort") <= F.col("last")).select("cohort", "cohort_users", F.explode(F.sequence(F.col("cohort").cast("bigint"), "last")).alias("month"))
    found = grid.join(seen, ["cohort", "month"], "left").withColumn("active_users", F.coalesce("active_users", F.lit(0)))
    return found.select(
        F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).cast("int").alias("month_number"),
        "cohort_users",
        "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"),
    )
