"""Mutation jobs: each writes new table snapshots to a fresh folder.

The folder being read is never written.  Every job returns its per-change
or per-row result as read back from what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import accounts, changes, differences, ingest, mutations, versions
from cadence.session import configure
from cadence.sources.snapshots import Snapshot
from cadence.sources.tables import Tables


def _tables(spark: SparkSession, root: str) -> Tables:
    configure(spark)
    return Tables(spark, root)


def create_habits(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Insert habits from the create rows of the change set; rejected creates written aside."""
    t = _tables(spark, root)
    snapshot = Snapshot(spark, "create_habits", output)
    checked = snapshot.write("checked", mutations.create_habits(t.habit_change, t.habit, t.app_user))
    snapshot.write("habit", t.habit.unionByName(mutations.created_habit_rows(checked)))
    snapshot.write("rejected", checked.where(F.col("outcome") != "created"))
    return checked.select("change_id", "outcome", F.col("new_habit_id").alias("habit_id"))


def update_habits(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Apply full and feed-form updates; the latest valid change per habit wins."""
    t = _tables(spark, root)
    snapshot = Snapshot(spark, "update_habits", output)
    updated = snapshot.write("updated", mutations.update_habits(t.habit_change, t.habit))
    unchanged = t.habit.join(updated.select("id"), "id", "left_anti")
    full = updated.join(t.habit.select("id", "user_id", "created_at"), "id", "inner").select(*t.habit.columns)
    snapshot.write("habit", unchanged.unionByName(full))
    return updated


def deactivate_habits(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Soft-delete habits named by valid deactivate changes; logs untouched."""
    t = _tables(spark, root)
    stored = Snapshot(spark, "deactivate_habits", output).write("habit", mutations.deactivate_habits(t.habit_change, t.habit))
    return stored.select("id", "is_active")


def delete_habits(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Hard-delete habits named by valid delete changes, with all their logs."""
    t = _tables(spark, root)
    deleted, habits, logs = mutations.delete_habits(t.habit_change, t.habit, t.habit_log)
    snapshot = Snapshot(spark, "delete_habits", output)
    result = snapshot.write("deleted", deleted)
    snapshot.write("habit", habits)
    snapshot.write_logs(t, logs)
    return result


def update_logs(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Apply log edits by id; the latest valid edit per log wins."""
    t = _tables(spark, root)
    snapshot = Snapshot(spark, "update_logs", output)
    edited = snapshot.write("edited", mutations.update_logs(t.log_change, t.habit_log, t.habit))
    snapshot.write_logs(t, t.habit_log.join(edited.select("id"), "id", "left_anti").unionByName(edited))
    return edited


def delete_logs(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Delete stored logs named by valid delete changes."""
    t = _tables(spark, root)
    deleted, remaining = mutations.delete_logs(t.log_change, t.habit_log, t.habit)
    snapshot = Snapshot(spark, "delete_logs", output)
    result = snapshot.write("deleted", deleted)
    snapshot.write_logs(t, remaining)
    return result


def delete_users_of(spark: SparkSession, root: str, targets: DataFrame, output: str | None = None) -> DataFrame:
    """Delete the users in ``targets`` (a ``user_id`` column) with everything they own."""
    t = _tables(spark, root)
    remaining = mutations.delete_users(targets, t.app_user, t.habit, t.habit_log, t.user_sessions)
    snapshot = Snapshot(spark, "delete_users", output)
    summary = None
    for name, df in remaining.items():
        stored = snapshot.write(name, df)
        part = mutations.summary_row(name, t[name], stored)
        summary = part if summary is None else summary.unionByName(part)
    return snapshot.write("summary", summary)


def register_users(spark: SparkSession, root: str, output: str | None = None, taken: int = 0) -> DataFrame:
    """Register accounts from sign-up requests; accepted users, with ids above ``taken``, appended to app_user."""
    t = _tables(spark, root)
    snapshot = Snapshot(spark, "register_users", output)
    registered = snapshot.write("registered", accounts.register(t.signup, t.app_user, taken))
    snapshot.write("app_user", t.app_user.unionByName(accounts.new_user_rows(registered)))
    snapshot.write("rejected", registered.where(F.col("reason").isNotNull()))
    return registered.select("signup_id", "username", "email", "tz", "reason", "user_id")


def apply_log_changes(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Apply log edits and deletes in change order; new log table and outcomes written."""
    t = _tables(spark, root)
    outcomes, new_log = changes.apply_log_changes(t.log_change, t.habit_log, t.habit)
    snapshot = Snapshot(spark, "apply_log_changes", output)
    stored = snapshot.write("outcomes", outcomes)
    snapshot.write_logs(t, new_log)
    snapshot.write("rejected", stored.where(F.col("outcome") != "applied"))
    return stored


def apply_habit_changes(spark: SparkSession, root: str, output: str | None = None, taken: int = 0) -> DataFrame:
    """Apply a habit change set in order; new habit and log tables and outcomes written.  New ids are above ``taken``."""
    t = _tables(spark, root)
    outcomes, new_habit, new_log = changes.apply_habit_changes(t.habit_change, t.habit, t.habit_log, t.app_user, taken)
    snapshot = Snapshot(spark, "apply_habit_changes", output)
    stored = snapshot.write("outcomes", outcomes)
    snapshot.write("habit", new_habit)
    snapshot.write_logs(t, new_log)
    snapshot.write("rejected", stored.where(~F.col("outcome").isin("applied", "created")))
    return stored


def habit_history(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Every version of each habit's settings with the time it applied, under the habit change set; written as a table."""
    t = _tables(spark, root)
    found = changes.habit_history(t.habit_change, t.habit, t.habit_log, t.app_user)
    return Snapshot(spark, "habit_history", output).write("habit_history", found)


def progress_by_version(spark: SparkSession, root: str) -> DataFrame:
    """Each habit's past periods judged by the settings of their day: how many of them met the target, by version."""
    t = _tables(spark, root)
    history = changes.habit_history(t.habit_change, t.habit, t.habit_log, t.app_user)
    _, _, logs = changes.apply_habit_changes(t.habit_change, t.habit, t.habit_log, t.app_user)
    return versions.progress_by_version(versions.in_force(history, t.app_user), logs)


def ingest_log_submissions(spark: SparkSession, root: str, output: str | None = None, taken: int = 0) -> DataFrame:
    """Validate posted log entries, append accepted ones, quarantine the rest.

    Appends go through the ledger in ``output``; running again over the
    same folder appends nothing twice.  New log ids are above ``taken``.
    """
    t = _tables(spark, root)
    snapshot = Snapshot(spark, "ingest_log_submissions", output)
    ledger = ingest.LogAppendLedger(spark, snapshot.root, t.habit_log, taken)
    ledger.append("batch", t.log_submission, t.app_user, t.habit)
    return ledger.results().select(*ingest.RESULT_COLUMNS)


def append_logs(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """New stored log rows of the accepted submissions, appended to the log table."""
    t = _tables(spark, root)
    snapshot = Snapshot(spark, "append_logs", output)
    ledger = ingest.LogAppendLedger(spark, snapshot.root, t.habit_log)
    ledger.append("batch", t.log_submission, t.app_user, t.habit)
    staged = ledger.results().where(F.col("reason").isNull())
    received = t.log_submission.dropDuplicates(["payload_id"]).select("payload_id", "received_at")
    return staged.join(received, "payload_id", "inner").select(
        "payload_id",
        F.col("log_id").alias("id"),
        "habit_id",
        "occurred_at",
        "quantity",
        F.lit(None).cast("string").alias("note"),
        F.col("received_at").alias("created_at"),
    )


def remove_double_entries(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Logs that repeat another one's habit, time, quantity and note, with the id of the one that stays.

    The cleaned log table and the removed logs are written.
    """
    t = _tables(spark, root)
    entry = ["habit_id", "occurred_at", "quantity", "note"]
    doubled = t.habit_log.groupBy(*entry).agg(F.min("id").alias("kept_id"), F.count("*").alias("n")).where("n > 1").alias("d")
    same = [F.col(f"l.{c}").eqNullSafe(F.col(f"d.{c}")) for c in entry]
    snapshot = Snapshot(spark, "remove_double_entries", output)
    repeats = t.habit_log.alias("l").join(doubled, same).where("l.id != d.kept_id").select("l.*", "d.kept_id")
    removed = snapshot.write("removed", repeats)
    snapshot.write_logs(t, t.habit_log.join(removed.select("id"), "id", "left_anti"))
    return removed.select("id", "kept_id")


def suspect_quantities(spark: SparkSession, root: str, factor: int = 100, output: str | None = None) -> DataFrame:
    """Logs far above the other quantities of their habit, written whole to a table for review."""
    t = _tables(spark, root)
    suspects = Snapshot(spark, "suspect_quantities", output).write("suspects", differences.suspect_quantities(t.habit_log, factor))
    return suspects.select("id", "habit_id", "quantity", "median_quantity")
