"""Key lookups, ordered listings and client feed projections.

Lookups take a DataFrame of keys and semi-join it to the stored table, so
a batch of any size is one join.  Listings number rows with exact
positions computed without a single window task per group (see
``cadence.operators.ordering``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions import text, zones
from cadence.operators import ordering


def lookup_users(keys: DataFrame, app_user: DataFrame) -> DataFrame:
    """Stored users found by exact username and by case-folded email.

    ``keys`` has ``key_id, username, email``; NULL never matches.  Output:
    ``key_id, by, user_id`` with ``by`` 'username' or 'email'.
    """
    users = app_user.select(F.col("id").alias("user_id"), F.col("username").alias("_u"), F.lower("email").alias("_e"))
    by_name = keys.join(users, keys["username"] == users["_u"], "inner").select(
        "key_id", F.lit("username").alias("by"), "user_id"
    )
    by_email = keys.join(users, F.lower(keys["email"]) == users["_e"], "inner").select(
        "key_id", F.lit("email").alias("by"), "user_id"
    )
    return by_name.unionByName(by_email)


def lookup_habits(keys: DataFrame, habit: DataFrame) -> DataFrame:
    """Stored habits, active or not, whose id is among ``keys.habit_id``."""
    ids = keys.select(F.col("habit_id").alias("id")).where(F.col("id").isNotNull())
    return habit.join(ids, "id", "left_semi")


def list_habits(habit: DataFrame, active_only: bool = True) -> DataFrame:
    """Each user's habits newest first with their position in the list."""
    h = habit.where(F.col("is_active")) if active_only else habit
    h = h.select("user_id", F.col("id").alias("habit_id"), "created_at")
    ranked = ordering.sliced_position(
        h,
        ["user_id"],
        ordering.reverse_day_slice(F.col("created_at")),
        [F.col("created_at").desc(), F.col("habit_id").desc()],
    )
    return ranked.select("user_id", "habit_id", F.col("position").cast("int").alias("position"))


def list_logs(habit_log: DataFrame) -> DataFrame:
    """Every log with its position in its habit's time-ordered list."""
    logs = habit_log.select("habit_id", F.col("id").alias("log_id"), "occurred_at")
    ranked = ordering.sliced_position(
        logs,
        ["habit_id"],
        ordering.day_slice(F.col("occurred_at")),
        [F.col("occurred_at").asc(), F.col("log_id").asc()],
    )
    return ranked.select("habit_id", "log_id", F.col("position").cast("int").alias("position"))


def logs_within(habit: DataFrame, habit_log: DataFrame, days: int = 30) -> DataFrame:
    """Each habit's logs in ``[created_at, created_at + days)``, in time order.

    An equi-join on ``habit_id`` with the range as a residual predicate.
    """
    h = habit.select(
        F.col("id").alias("habit_id"),
        F.col("created_at").alias("_lo"),
        (F.col("created_at") + F.make_dt_interval(F.lit(days))).alias("_hi"),
    )
    logs = habit_log.select("habit_id", F.col("id").alias("log_id"), "occurred_at", "quantity")
    inside = logs.join(h, "habit_id", "inner").where((F.col("occurred_at") >= F.col("_lo")) & (F.col("occurred_at") < F.col("_hi")))
    ranked = ordering.sliced_position(
        inside,
        ["habit_id"],
        ordering.day_slice(F.col("occurred_at")),
        [F.col("occurred_at").asc(), F.col("log_id").asc()],
    )
    return ranked.select("habit_id", "log_id", "occurred_at", "quantity", F.col("position").cast("int").alias("position"))


def user_logs(habit: DataFrame, habit_log: DataFrame) -> DataFrame:
    """All logs of each user's habits in client order, with positions.

    Habits newest first (``created_at``, then ``id``, descending), then each
    habit's logs by time and id.  A log's position is the number of logs of
    the user's earlier habits plus its position within its own habit.
    """
    h = habit.select(F.col("id").alias("habit_id"), "user_id", F.col("created_at").alias("habit_created_at"))
    logs = habit_log.select(F.col("id").alias("log_id"), "habit_id", "occurred_at").join(h.select("habit_id"), "habit_id", "left_semi")
    within = ordering.sliced_position(
        logs,
        ["habit_id"],
        ordering.day_slice(F.col("occurred_at")),
        [F.col("occurred_at").asc(), F.col("log_id").asc()],
        name="_pos",
    )
    per_habit = logs.groupBy("habit_id").agg(F.count(F.lit(1)).alias("_n"))
    w = (
        Window.partitionBy("user_id")
        .orderBy(F.col("habit_created_at").desc(), F.col("habit_id").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        h.join(per_habit, "habit_id", "inner")
        .withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
        .select("habit_id", "user_id", "_off")
    )
    return within.join(offsets, "habit_id", "inner").select(
        "user_id", "habit_id", "log_id", (F.col("_off") + F.col("_pos")).cast("bigint").alias("position")
    )


def habit_feed(habit: DataFrame) -> DataFrame:
    """Active habits in the client feed shape."""
    return habit.where(F.col("is_active")).select(
        "user_id",
        F.col("id").cast("string").alias("id"),
        "name",
        F.coalesce(F.col("unit_label"), F.lit("")).alias("unit"),
        F.col("target_per_period").cast("double").alias("goal"),
    )


def log_feed(habit_log: DataFrame, habit: DataFrame, app_user: DataFrame) -> DataFrame:
    """Logs in the client feed shape, in the owner's local time."""
    owners = app_user.where(zones.is_valid_zone(F.col("tz"))).select(F.col("id").alias("user_id"), F.col("tz").alias("zone"))
    h = habit.select(F.col("id").alias("habit_id"), "user_id").join(owners, "user_id", "inner")
    joined = habit_log.join(h, "habit_id", "inner")
    local = zones.local_time_of_valid(F.col("occurred_at"), F.col("zone"))
    return joined.select(
        "user_id",
        F.col("id").cast("string").alias("id"),
        F.col("habit_id").cast("string").alias("habitId"),
        text.machine_minute(local).alias("date"),
        text.display_minute(local).alias("date_display"),
        F.col("quantity").cast("double").alias("qty"),
    )


def habit_catalog(habit: DataFrame) -> DataFrame:
    """One readable report row per habit."""
    period = F.col("period")
    unit = F.col("unit_label")
    n_days = F.coalesce(F.col("rolling_len_days").cast("string"), F.lit("?"))
    phrase = (
        F.when(period == "daily", F.lit("per day"))
        .when(period == "weekly", F.lit("per week"))
        .when(period == "monthly", F.lit("per month"))
        .when(period == "rolling", F.concat(F.lit("over "), n_days, F.lit(" days")))
    )
    settings = (
        F.when(period == "weekly", F.concat(F.lit("week starts DOW="), F.col("week_start_dow").cast("string")))
        .when(period == "monthly", F.concat(F.lit("month anchor day="), F.col("month_anchor_day").cast("string")))
        .when(
            period == "rolling",
            F.concat(F.lit("length="), n_days, F.lit(" days, anchor="), F.date_format("anchor_date", "yyyy-MM-dd")),
        )
        .when(period == "daily", F.lit("calendar-aligned day"))
    )
    return habit.select(
        F.col("id").alias("habit_id"),
        "name",
        F.when(F.col("is_active"), F.lit("Active")).otherwise(F.lit("Archived")).alias("status"),
        text.display_date(F.to_date("created_at")).alias("created_text"),
        text.squeeze_spaces(F.concat_ws(" ", text.plain_number(F.col("target_per_period")), unit, phrase)).alias("target_text"),
        F.col("agg").alias("aggregation"),
        text.squeeze_spaces(F.concat_ws(" ", text.plain_number(F.col("per_log_default_qty")), unit)).alias("default_text"),
        text.squeeze_spaces(settings).alias("settings_text"),
        F.col("tz").alias("tz_override"),
    )
