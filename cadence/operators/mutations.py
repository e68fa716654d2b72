"""Table mutations as batch jobs deriving new snapshots.

Each job takes the stored tables and a change set, decides an outcome per
change with joins against the stored keys, and returns the new rows of the
affected tables.  Changes that are checked "alone" against the stored
tables are pure joins; where the last valid change per key wins, a
``max_by`` aggregation picks it without ordering whole groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions import zones
from cadence.operators import ids, quality
from cadence.sources.schemas import HABIT

# ---------------------------------------------------------------- habits


def is_missing(col: Column) -> Column:
    return col.isNull() | (col == "")


def settings_outcome(carries_all: bool) -> Column:
    """bad_name, bad_value or bad_zone for the settings a change carries."""
    name = F.col("name")
    bad_name = is_missing(name)
    overflow = F.coalesce(F.abs(F.col("target_per_period")) >= quality.AMOUNT_LIMIT, F.lit(False))
    if carries_all:
        nulls = F.lit(False)
        for c in quality.REQUIRED_SETTINGS:
            if c != "name":
                nulls = nulls | F.col(c).isNull()
        bad_value = (
            nulls
            | ~F.col("agg").isin(quality.AGG_VALUES)
            | ~F.col("period").isin(quality.PERIOD_VALUES)
            | ~F.col("week_start_dow").between(0, 6)
            | ~F.col("month_anchor_day").between(1, 28)
            | F.coalesce(F.col("rolling_len_days") < 1, F.lit(False))
            | overflow
        )
        bad_zone = F.col("tz").isNotNull() & ~zones.is_valid_zone(F.col("tz"))
    else:
        bad_value = F.col("target_per_period").isNull() | overflow
        bad_zone = F.lit(False)
    return (
        F.when(bad_name, F.lit("bad_name"))
        .when(F.coalesce(bad_value, F.lit(True)), F.lit("bad_value"))
        .when(F.coalesce(bad_zone, F.lit(False)), F.lit("bad_zone"))
    )


def empty_unit_to_null(col: Column) -> Column:
    return F.when(col != "", col)


def stored_habit_keys(habit: DataFrame) -> DataFrame:
    return habit.select(F.col("id").alias("_hid"), F.col("user_id").alias("_owner"), F.lit(True).alias("_exists"))


def create_habits(changes: DataFrame, habit: DataFrame, app_user: DataFrame) -> DataFrame:
    """Outcome and id of each create, checked against the stored tables; no id is given twice.

    Returns the change rows with ``outcome`` and ``new_habit_id`` plus the
    filled settings; created rows are those with outcome ``created``.
    """
    creates = quality.with_defaults(
        quality.distinct_changes(changes).where(F.col("action") == "create")
    ).withColumn("unit_label", empty_unit_to_null(F.col("unit_label")))
    users = app_user.select(F.col("id").alias("_uid"), F.lit(True).alias("_user_ok")).dropDuplicates(["_uid"])
    keys = stored_habit_keys(habit).dropDuplicates(["_hid"])
    checked = creates.join(users, creates["user_id"] == users["_uid"], "left").join(
        keys, creates["habit_id"] == keys["_hid"], "left"
    )
    outcome = (
        F.when(F.col("_user_ok").isNull(), F.lit("unknown_user"))
        .when(F.col("_exists").isNotNull(), F.lit("duplicate_id"))
        .otherwise(settings_outcome(carries_all=True))
    )
    checked = checked.withColumn("outcome", F.coalesce(outcome, F.lit("created")))
    # An id that several creates supply goes to the first of them that is created.
    taken = checked.where("outcome = 'created' and habit_id is not null").groupBy("habit_id").agg(F.min("change_id").alias("_taken_by"))
    repeats = (F.col("_taken_by") < F.col("change_id")) & (F.col("outcome") != "unknown_user")
    checked = checked.join(taken, "habit_id", "left").withColumn("outcome", F.when(repeats, "duplicate_id").otherwise(F.col("outcome"))).drop("_taken_by")
    base = max(ids.scalar_max(habit, "id"), ids.scalar_max(creates, "habit_id"))
    min_change = ids.scalar_min(creates, "change_id")
    new_id = F.coalesce(F.col("habit_id"), ids.keyed_ids(F.col("change_id"), base, min_change))
    return checked.withColumn("new_habit_id", F.when(F.col("outcome") == "created", new_id)).drop(
        "_uid", "_user_ok", "_hid", "_owner", "_exists"
    )


def created_habit_rows(checked: DataFrame) -> DataFrame:
    """Created habits in the stored habit shape."""
    return checked.where(F.col("outcome") == "created").select(
        F.col("new_habit_id").alias("id"),
        "user_id",
        *[F.col(c).try_cast(habit_type(c)).alias(c) for c in quality.SETTINGS],
        F.col("changed_at").alias("created_at"),
    )


def habit_type(column: str) -> str:
    return HABIT[column].dataType.simpleString()


def _owner_check(checked: DataFrame) -> Column:
    return (
        F.when(F.col("_exists").isNull(), F.lit("unknown_habit"))
        .when(F.col("user_id").isNotNull() & (F.col("user_id") != F.col("_owner")), F.lit("not_owner"))
    )


def update_habits(changes: DataFrame, habit: DataFrame) -> DataFrame:
    """Stored habits after their latest valid update, one row per updated habit."""
    rows = quality.distinct_changes(changes).where(F.col("action").isin("update", "update_feed"))
    keys = stored_habit_keys(habit).dropDuplicates(["_hid"])
    checked = rows.join(keys, rows["habit_id"] == keys["_hid"], "left")
    full = F.col("action") == "update"
    outcome = F.coalesce(
        _owner_check(checked),
        F.when(full, settings_outcome(carries_all=True)).otherwise(settings_outcome(carries_all=False)),
    )
    valid = checked.where(outcome.isNull())
    winner = valid.groupBy("habit_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in ["action", *quality.SETTINGS]]), F.col("change_id")).alias("_w")
    )
    joined = habit.join(winner, habit["id"] == winner["habit_id"], "inner")
    is_full = F.col("_w.action") == "update"
    feed_cols = {"name", "unit_label", "target_per_period"}
    out = []
    for c in quality.SETTINGS:
        new = F.col(f"_w.{c}")
        if c == "unit_label":
            new = empty_unit_to_null(new)
        if c in feed_cols:
            value = new
        else:
            value = F.when(is_full, new).otherwise(F.col(c))
        out.append(value.try_cast(habit_type(c)).alias(c))
    return joined.select(F.col("id"), *out)


def valid_targets(changes: DataFrame, habit: DataFrame, action: str) -> DataFrame:
    """Distinct stored habit ids named by ``action`` changes of their owner (or of nobody)."""
    rows = changes.where(F.col("action") == action)
    keys = stored_habit_keys(habit)
    joined = rows.join(keys, rows["habit_id"] == keys["_hid"], "inner")
    ok = joined.where(F.col("user_id").isNull() | (F.col("user_id") == F.col("_owner")))
    return ok.select(F.col("habit_id")).distinct()


def deactivate_habits(changes: DataFrame, habit: DataFrame) -> DataFrame:
    """All stored habits with ``is_active`` cleared where a valid deactivate names them."""
    targets = valid_targets(changes, habit, "deactivate").withColumn("_off", F.lit(True))
    joined = habit.join(targets, habit["id"] == targets["habit_id"], "left")
    return joined.select(
        *[F.col(c) for c in habit.columns if c != "is_active"],
        F.when(F.col("_off"), F.lit(False)).otherwise(F.col("is_active")).alias("is_active"),
    ).select(*habit.columns)


def delete_habits(changes: DataFrame, habit: DataFrame, habit_log: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(deleted habits with log counts, remaining habits, remaining logs)``.

    Only logs of deleted habits are counted: the (small) set of deleted ids
    filters the log table before the aggregation.
    """
    targets = valid_targets(changes, habit, "delete")
    per_habit = (
        habit_log.select("habit_id")
        .join(targets, "habit_id", "left_semi")
        .groupBy("habit_id")
        .agg(F.count(F.lit(1)).alias("logs_deleted"))
    )
    deleted = targets.join(per_habit, "habit_id", "left").select(
        "habit_id", F.coalesce(F.col("logs_deleted"), F.lit(0)).cast("bigint").alias("logs_deleted")
    )
    ids_df = targets.select(F.col("habit_id").alias("id"))
    return (
        deleted,
        habit.join(ids_df, "id", "left_anti"),
        habit_log.join(targets, "habit_id", "left_anti"),
    )


# ---------------------------------------------------------------- logs


def named_logs(habit_log: DataFrame, changes: DataFrame) -> DataFrame:
    """The stored logs that changes name.  Only ids of changes are sent around, not the log table."""
    return habit_log.join(changes.select(F.col("log_id").alias("id")), "id", "left_semi")


def _log_keys(habit_log: DataFrame, habit: DataFrame) -> DataFrame:
    """Stored logs with the owner of their current habit."""
    owners = habit.select(F.col("id").alias("_h"), F.col("user_id").alias("_owner")).dropDuplicates(["_h"])
    logs = habit_log.select(F.col("id").alias("_lid"), F.col("habit_id").alias("_cur_habit"), F.lit(True).alias("_exists"))
    return logs.join(owners, logs["_cur_habit"] == owners["_h"], "left").drop("_h")


def log_change_outcome(action: Column) -> Column:
    """Outcome of a log change checked against its stored log and the habit table."""
    owner_differs = F.col("user_id").isNotNull() & (
        F.col("_owner").isNull() | (F.col("user_id") != F.col("_owner"))
    )
    return (
        F.when(F.col("_exists").isNull(), F.lit("noop"))
        .when(owner_differs, F.lit("not_owner"))
        .when((action == "update") & F.col("_target_known").isNull(), F.lit("unknown_habit"))
        .when((action == "update") & F.col("occurred_at").isNull(), F.lit("bad_time"))
        .when((action == "update") & F.coalesce(F.col("quantity") < 0, F.lit(True)), F.lit("bad_quantity"))
        .otherwise(F.lit("applied"))
    )


def checked_log_changes(changes: DataFrame, habit_log: DataFrame, habit: DataFrame) -> DataFrame:
    """Each distinct log change with its outcome against the stored tables alone."""
    rows = quality.distinct_changes(changes)
    keys = _log_keys(named_logs(habit_log, rows), habit).dropDuplicates(["_lid"])
    known = habit.select(F.col("id").alias("_t"), F.lit(True).alias("_target_known")).dropDuplicates(["_t"])
    joined = rows.join(keys, rows["log_id"] == keys["_lid"], "left").join(known, rows["habit_id"] == known["_t"], "left")
    return joined.withColumn("outcome", log_change_outcome(F.col("action")))


def update_logs(changes: DataFrame, habit_log: DataFrame, habit: DataFrame) -> DataFrame:
    """Stored logs after their latest applied edit, one row per edited log."""
    checked = checked_log_changes(changes.where(F.col("action") == "update"), habit_log, habit)
    winner = checked.where(F.col("outcome") == "applied").groupBy("log_id").agg(
        F.max_by(F.struct("habit_id", "occurred_at", "quantity", "note"), F.col("change_id")).alias("_w")
    )
    joined = habit_log.join(winner, habit_log["id"] == winner["log_id"], "inner")
    return joined.select(
        "id",
        F.col("_w.habit_id").alias("habit_id"),
        F.col("_w.occurred_at").alias("occurred_at"),
        F.col("_w.quantity").alias("quantity"),
        F.col("_w.note").alias("note"),
        "created_at",
    )


def delete_logs(changes: DataFrame, habit_log: DataFrame, habit: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(deleted logs with their stored habit, remaining logs)``."""
    checked = checked_log_changes(changes.where(F.col("action") == "delete"), habit_log, habit)
    gone = checked.where(F.col("outcome") == "applied").select("log_id").distinct()
    deleted = habit_log.join(gone, habit_log["id"] == gone["log_id"], "inner").select(
        F.col("id").alias("log_id"), "habit_id"
    )
    return deleted, habit_log.join(gone.withColumnRenamed("log_id", "id"), "id", "left_anti")


# ---------------------------------------------------------------- users


def delete_users(targets: DataFrame, app_user: DataFrame, habit: DataFrame, habit_log: DataFrame, user_sessions: DataFrame):
    """Remove users with their habits, those habits' logs and their sessions.

    ``targets`` has a ``user_id`` column.  Returns the four remaining tables
    and a per-table summary of rows before, deleted and after.
    """
    doomed = targets.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    doomed_habits = habit.join(doomed, "user_id", "left_semi").select(F.col("id").alias("habit_id")).distinct()
    remaining = {
        "app_user": app_user.join(doomed.withColumnRenamed("user_id", "id"), "id", "left_anti"),
        "habit": habit.join(doomed, "user_id", "left_anti"),
        "habit_log": habit_log.join(doomed_habits, "habit_id", "left_anti"),
        "user_sessions": user_sessions.join(doomed, "user_id", "left_anti"),
    }
    return remaining


def summary_row(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows before, deleted and after for one table, as one aggregation."""
    tagged = before.select(F.lit(1).alias("_b"), F.lit(0).alias("_a")).unionByName(
        after.select(F.lit(0).alias("_b"), F.lit(1).alias("_a"))
    )
    counts = tagged.agg(F.sum("_b").cast("bigint").alias("rows_before"), F.sum("_a").cast("bigint").alias("rows_after"))
    return counts.select(
        F.lit(name).alias("table_name"),
        F.coalesce(F.col("rows_before"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce(F.col("rows_before") - F.col("rows_after"), F.lit(0)).cast("bigint").alias("rows_deleted"),
        F.coalesce(F.col("rows_after"), F.lit(0)).cast("bigint").alias("rows_after"),
    )
