"""Engagement jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import engagement
from cadence.session import configure
from cadence.sources.snapshots import Snapshot
from cadence.sources.tables import Tables


def _tables(spark: SparkSession, root: str) -> Tables:
    configure(spark)
    return Tables(spark, root)


def weekly_digest(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """A line for each active habit of a user in every week with logs: total, periods met, and progress of the one under way.

    The table ``digests`` has one row to send for each user and week, with the
    address and all lines.
    """
    t = _tables(spark, root)
    snapshot = Snapshot(spark, "weekly_digest", output)
    config = engagement.owner_config(t.habit, t.app_user)
    daily = snapshot.write("daily", engagement.daily_logs(config, t.habit_log))
    lines = snapshot.write("lines", engagement.weekly_digest(config, daily))
    line = F.struct("habit_id", "name", "total", "periods_ended", "periods_met", "progress_ratio")
    snapshot.write("digests", lines.groupBy("user_id", "week_start").agg(F.first("email").alias("email"), F.sort_array(F.collect_list(line)).alias("lines")))
    return lines


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each month's new users who log habits in every later month."""
    t = _tables(spark, root)
    return engagement.user_retention(t.app_user, t.habit, t.habit_log)
