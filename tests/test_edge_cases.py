"""Hand-worked edge cases: zones, day edges, daylight saving, zero values, rounding, ties."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from cadence.functions import zones
from cadence.operators import feeds, rollup
from cadence.sources import schemas

UTC = dt.timezone.utc


def _habits(spark, rows):
    full = []
    for r in rows:
        base = dict(
            id=1, user_id=1, name="h", unit_label=None, agg="sum", target_per_period=decimal.Decimal("1.00"),
            per_log_default_qty=decimal.Decimal("1.00"), period="daily", week_start_dow=1, month_anchor_day=1,
            rolling_len_days=None, anchor_date=dt.date(1970, 1, 5), tz=None, is_active=True,
            created_at=dt.datetime(2025, 1, 1, tzinfo=UTC),
        )
        base.update(r)
        full.append(tuple(base[f.name] for f in schemas.HABIT.fields))
    return spark.createDataFrame(full, schemas.HABIT)


def _users(spark, rows):
    return spark.createDataFrame(
        [(i, None, tz, dt.datetime(2025, 1, 1, tzinfo=UTC), f"u{i}", "") for i, tz in rows], schemas.APP_USER
    )


def _logs(spark, rows):
    return spark.createDataFrame(
        [(i, h, t, decimal.Decimal(q), None, t) for i, (h, t, q) in enumerate(rows, start=1)], schemas.HABIT_LOG
    )


def test_zone_override_moves_rollup_day_not_feed(spark):
    users = _users(spark, [(1, "America/Toronto")])
    habits = _habits(spark, [{"id": 1, "tz": "Asia/Tokyo"}])
    logs = _logs(spark, [(1, dt.datetime(2025, 9, 10, 16, tzinfo=UTC), "1")])
    cfg = rollup.effective_config(habits, users)
    out = rollup.rollup(cfg, logs, dt.date(2025, 9, 10), dt.date(2025, 9, 11))
    got = {r.bucket_start.date(): float(r.value) for r in out.collect()}
    assert got == {dt.date(2025, 9, 10): 0.0, dt.date(2025, 9, 11): 1.0}
    feed = feeds.log_feed(logs, habits, users).first()
    assert feed.date == "2025-09-10T12:00" and feed.date_display == "Sep 10, 2025 at 12:00pm"


def test_local_midnight_opens_its_bucket(spark):
    users = _users(spark, [(1, "America/Toronto")])
    habits = _habits(spark, [{"id": 1}])
    # 04:00 UTC is local midnight in Toronto during daylight time.
    logs = _logs(spark, [(1, dt.datetime(2025, 9, 11, 4, tzinfo=UTC), "2"), (1, dt.datetime(2025, 9, 11, 3, 59, 59, tzinfo=UTC), "5")])
    cfg = rollup.effective_config(habits, users)
    got = {r.bucket_start.date(): float(r.value) for r in rollup.rollup(cfg, logs, dt.date(2025, 9, 10), dt.date(2025, 9, 11)).collect()}
    assert got == {dt.date(2025, 9, 10): 5.0, dt.date(2025, 9, 11): 2.0}


def test_daylight_saving_gaps_and_overlaps(spark):
    df = spark.createDataFrame(
        [("2025-03-09 02:30:00", "America/Toronto"), ("2025-11-02 01:30:00", "America/Toronto")], "t string, z string"
    ).select(zones.instant_of_local(F.col("t").cast("timestamp_ntz"), F.col("z")).alias("i"))
    got = [r.i.replace(tzinfo=None) for r in df.collect()]
    assert got == [dt.datetime(2025, 3, 9, 7, 30), dt.datetime(2025, 11, 2, 5, 30)]


def test_zero_quantity_counts_for_count_and_boolean(spark):
    users = _users(spark, [(1, "UTC")])
    habits = _habits(spark, [{"id": 1, "agg": "sum"}, {"id": 2, "agg": "count"}, {"id": 3, "agg": "boolean"}])
    t = dt.datetime(2025, 9, 10, 12, tzinfo=UTC)
    logs = _logs(spark, [(1, t, "0"), (2, t, "0"), (3, t, "0")])
    cfg = rollup.effective_config(habits, users)
    got = {r.habit_id: float(r.value) for r in rollup.rollup(cfg, logs, dt.date(2025, 9, 10), dt.date(2025, 9, 10)).collect()}
    assert got == {1: 0.0, 2: 1.0, 3: 1.0}
