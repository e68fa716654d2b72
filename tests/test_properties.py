"""Property, golden and plan tests of the rollup and dashboard."""

from __future__ import annotations

import contextlib
import datetime as dt
import decimal
import io
from hypothesis import strategies as st

from cadence.operators import  rollup
from cadence.sources import schemas

UTC = dt.timezone.utc
EDT = dt.timezone(dt.timedelta(hours=-4))


def brute_start(day: dt.date, period: str, dow: int, length: int | None, anchor: dt.date) -> dt.date | None:
    """The bucket start of ``day`` by walking the calendar, no modular arithmetic."""
    if period == "daily":
        return day
    if period == "weekly":
        if not 0 <= dow <= 6:
            return None
        d = day
        while (d.isoweekday() % 7) != dow:
            d -= dt.timedelta(days=1)
        return d
    if period == "monthly":
        return day.replace(day=1)
    if period == "rolling":
        if length is None or length < 1:
            return None
        d = anchor
        while d > day:
            d -= dt.timedelta(days=length)
        while d + dt.timedelta(days=length) <= day:
            d += dt.timedelta(days=length)
        return d
    return None


habit_rules = st.tuples(
    st.sampled_from(["daily", "weekly", "monthly", "rolling", "yearly"]),
    st.integers(-1, 7),
    st.one_of(st.none(), st.integers(0, 40)),
    st.dates(dt.date(1990, 1, 1), dt.date(2040, 1, 1)),
)


def _seed(spark):
    """The development seed scenario: two Toronto users, five habits, seventeen logs (made up)."""
    users = spark.createDataFrame(
        [(1, "a@x.io", "America/Toronto", None, "alice", ""), (2, "b@x.io", "America/Toronto", None, "bob", "")], schemas.APP_USER
    )
    base = dict(unit_label=None, per_log_default_qty=decimal.Decimal("1"), week_start_dow=1, month_anchor_day=1,
                rolling_len_days=None, anchor_date=dt.date(1970, 1, 5), tz=None, is_active=True)
    specs = [
        (1, 1, "sum", "daily", "60", {}), (2, 1, "count", "weekly", "3", {}), (3, 1, "sum", "monthly", "500", {}),
        (4, 1, "sum", "rolling", "14", {"rolling_len_days": 7}), (5, 2, "boolean", "daily", "1", {}),
    ]
    habit_rows = []
    for hid, uid, agg, period, target, extra in specs:
        row = {**base, **extra, "id": hid, "user_id": uid, "name": f"h{hid}", "agg": agg, "period": period,
               "target_per_period": decimal.Decimal(target), "created_at": dt.datetime(2025, 8, 1, tzinfo=UTC)}
        habit_rows.append(tuple(row[f.name] for f in schemas.HABIT.fields))
    habits = spark.createDataFrame(habit_rows, schemas.HABIT)
    local = [
        (1, "2025-09-10 18:00", "45"), (1, "2025-09-11 07:30", "65"),
        (2, "2025-09-09 12:00", "1"), (2, "2025-09-10 12:00", "1"), (2, "2025-09-12 09:10", "1"),
        (3, "2025-09-01 20:15", "30"), (3, "2025-09-05 21:00", "40"), (3, "2025-09-08 22:05", "25"), (3, "2025-09-12 19:30", "60"),
        (4, "2025-09-07 08:00", "2"), (4, "2025-09-08 12:00", "1"), (4, "2025-09-09 09:30", "2"), (4, "2025-09-10 14:10", "2"),
        (4, "2025-09-11 10:05", "2"), (4, "2025-09-12 11:45", "2"), (4, "2025-09-13 09:00", "2"),
        (5, "2025-09-11 07:00", "1"),
    ]
    logs = spark.createDataFrame(
        [(i, h, dt.datetime.fromisoformat(t).replace(tzinfo=EDT), decimal.Decimal(q), None, dt.datetime(2025, 9, 14, tzinfo=UTC))
         for i, (h, t, q) in enumerate(local, start=1)],
        schemas.HABIT_LOG,
    )
    return users, habits, logs


def test_seed_rollup_golden(spark):
    users, habits, logs = _seed(spark)
    cfg = rollup.effective_config(habits, users)
    out = rollup.rollup(cfg, logs, dt.date(2025, 9, 7), dt.date(2025, 9, 13))
    assert out.count() == 19
    got = {(r.habit_id, r.bucket_start.date()): float(r.value) for r in out.collect()}
    assert got[(3, dt.date(2025, 9, 1))] == 155.0 and got[(2, dt.date(2025, 9, 1))] == 0.0
