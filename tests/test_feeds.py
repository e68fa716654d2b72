"""Lookups, listings and feeds against reference SQL; documents by round trip."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F


def test_catalog_texts(spark):
    rows = [
        (1, 1, "Read", "pages", "sum", "12.50", "1.00", "weekly", 3, 1, None, "2024-01-01", None, True, "2025-03-04 10:00:00"),
        (2, 1, "Run", None, "count", "-1.00", "2.00", "rolling", 1, 1, None, "2024-01-15", "UTC", False, "2025-03-04 10:00:00"),
        (3, 1, "Walk", "  long   miles ", "sum", "60.00", "1.00", "daily", 1, 1, None, "1970-01-05", None, True, "2025-12-24 10:00:00"),
    ]
    df = spark.createDataFrame(
        rows,
        "id long, user_id long, name string, unit_label string, agg string, target_per_period string, "
        "per_log_default_qty string, period string, week_start_dow int, month_anchor_day int, rolling_len_days int, "
        "anchor_date string, tz string, is_active boolean, created_at string",
    ).select(
        "id", "user_id", "name", "unit_label", "agg",
        F.col("target_per_period").cast("decimal(12,2)").alias("target_per_period"),
        F.col("per_log_default_qty").cast("decimal(12,2)").alias("per_log_default_qty"),
        "period", "week_start_dow", "month_anchor_day", "rolling_len_days",
        F.col("anchor_date").cast("date").alias("anchor_date"), "tz", "is_active",
        F.col("created_at").cast("timestamp").alias("created_at"),
    )
    from cadence.operators import feeds

    got = {r.habit_id: r for r in feeds.habit_catalog(df).collect()}
    assert got[1].target_text == "12.5 pages per week"
    assert got[1].settings_text == "week starts DOW=3"
    assert got[1].created_text == "Mar 4, 2025"
    assert got[2].status == "Archived" and got[2].target_text == "-1 over ? days"
    assert got[2].settings_text == "length=? days, anchor=2024-01-15"
    assert got[3].target_text == "60 long miles per day" and got[3].default_text == "1 long miles"
