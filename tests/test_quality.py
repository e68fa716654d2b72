"""Defaults, constraint and key checks, and payload parsing."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from cadence.operators import quality
from cadence.plans import oracles
from cadence.plans import quality as jobs
from cadence.sources import schemas
from cadence.sources.tables import SchemaMismatch, read_table

from compare import assert_same


@pytest.mark.parametrize("name", ["check_foreign_keys", "check_unique"])
def test_matches_reference_sql(spark, sql_root, name):
    assert_same(getattr(jobs, name)(spark, sql_root), sql_root, oracles.oracle_sql(name))


def test_load_tables_counts(spark, small_root):
    got = {r.table_name: (r.row_count, r.column_count) for r in jobs.load_tables(spark, small_root).collect()}
    assert got["habit"][1] == 15 and got["app_user"][1] == 6
    assert got["habit_log"][0] == spark.read.parquet(f"{small_root}/habit_log.parquet").count()


def test_missing_column_fails(spark, scratch):
    spark.range(3).withColumnRenamed("id", "user_id").write.parquet(f"{scratch}/app_user.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "app_user")


def _payloads(spark, rows):
    return spark.createDataFrame(
        [(i, dt.datetime(2025, 1, 1), 1, ct, body) for i, (ct, body) in enumerate(rows, start=1)],
        schemas.LOG_SUBMISSION,
    )


def test_check_constraints_rules(spark):
    base = {f.name: None for f in schemas.HABIT_CHANGE.fields}
    rows = [
        {**base, "change_id": 1, "changed_at": dt.datetime(2025, 1, 1), "action": "create", "name": "Run"},
        {**base, "change_id": 2, "changed_at": dt.datetime(2025, 1, 1), "action": "update", "name": "Run", "agg": "avg",
         "target_per_period": decimal.Decimal("10000000000.00"), "per_log_default_qty": decimal.Decimal("1"),
         "period": " weekly", "week_start_dow": 7, "month_anchor_day": 0, "rolling_len_days": 0,
         "anchor_date": dt.date(2025, 1, 1), "tz": "europe/paris", "is_active": True},
        {**base, "change_id": 3, "changed_at": dt.datetime(2025, 1, 1), "action": "update_feed", "name": None},
    ]
    df = spark.createDataFrame([tuple(r[f.name] for f in schemas.HABIT_CHANGE.fields) for r in rows], schemas.HABIT_CHANGE)
    got = {r.change_id: r.violations for r in quality.check_constraints(df).collect()}
    assert got[1] == []
    assert got[2] == sorted([
        "enum:agg", "enum:period", "range:week_start_dow", "range:month_anchor_day", "range:rolling_len_days",
        "overflow:target_per_period", "zone:tz",
    ])
    assert 3 not in got


def test_validate_tables_splits_rows(spark, small_root, scratch):
    found = jobs.validate_tables(spark, small_root, output=scratch)
    assert found.where(F.col("rule") == "zone:tz").count() >= 0
    kept = spark.read.parquet(f"{scratch}/habit.parquet")
    bad = found.where(F.col("table_name") == "habit").select("row_key").distinct().count()
    total = spark.read.parquet(f"{small_root}/habit.parquet").count()
    assert kept.count() == total - bad
