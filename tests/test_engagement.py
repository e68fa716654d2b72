"""Weekly digests, retention and posted forms against plain readings of their rules."""

from __future__ import annotations

import collections
import datetime as dt
import zoneinfo
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cadence.operators import forms
from cadence.plans import engagement, oracles
from cadence.sources import schemas
from cadence.sources.tables import Tables

from compare import assert_same

ZONES = zoneinfo.available_timezones() - {"Factory", "localtime"}
DAY = dt.timedelta(days=1)


def period(habit, day):
    """First and last day of the habit's period that holds ``day``; None for a rolling habit without a length."""
    if habit["period"] == "monthly":
        first = day.replace(day=1)
        return first, (first + 32 * DAY).replace(day=1) - DAY
    length = {"daily": 1, "weekly": 7}.get(habit["period"], habit["rolling_len_days"])
    origin = {"daily": day, "weekly": dt.date(1970, 1, 4) + (habit["week_start_dow"] or 0) * DAY}.get(habit["period"], habit["anchor_date"])
    if not length:
        return None
    first = day - (day - origin).days % length * DAY
    return first, first + (length - 1) * DAY


def plain_digest(t):
    """Every week is walked day by day."""
    users = {u["id"]: u for u in t.app_user.collect() if u["tz"] in ZONES}
    habits = {h["id"]: h for h in t.habit.collect() if h["is_active"] and h["user_id"] in users}
    days = collections.defaultdict(lambda: collections.defaultdict(list))
    for log in t.habit_log.collect():
        if log["habit_id"] in habits:
            zone = zoneinfo.ZoneInfo(users[habits[log["habit_id"]]["user_id"]]["tz"])
            days[log["habit_id"]][log["occurred_at"].astimezone(zone).date()].append(log["quantity"])

    def value(habit, first, last):
        found = [q for d, qs in days[habit["id"]].items() if first <= d <= last for q in qs]
        return {"sum": sum(found), "count": len(found), "boolean": min(1, len(found))}[habit["agg"]]

    weeks = {(habits[h]["user_id"], d - d.weekday() * DAY) for h in habits for d in days[h]}
    out = set()
    for h, habit in habits.items():
        target = habit["target_per_period"]
        for user, monday in weeks:
            if user != habit["user_id"]:
                continue
            week = [monday + k * DAY for k in range(7)]
            ended = [p for d in week if (p := period(habit, d)) and p[1] == d]
            met = sum(1 for p in ended if target > 0 and value(habit, *p) >= target)
            current = period(habit, week[-1])
            ratio = round(float(value(habit, current[0], week[-1])) / float(target), 9) if current and target else None
            total = sum(q for d in week for q in days[h].get(d, []))
            out.add((user, monday, h, users[user]["email"], habit["name"], Decimal(total), len(ended), met, ratio))
    return out


def test_weekly_digest_matches_a_walk_over_days(spark, small_root, scratch):
    got = engagement.weekly_digest(spark, small_root, scratch).collect()
    assert {(*r[:8], None if r[8] is None else round(r[8], 9)) for r in got} == plain_digest(Tables(spark, small_root)) and got
    sent = spark.read.parquet(scratch + "/digests.parquet")
    assert sent.count() == len({r[:2] for r in got}) and sent.agg(F.sum(F.size("lines"))).first()[0] == len(got)


def test_retention_matches_reference_sql(spark, sql_root):
    assert_same(engagement.user_retention(spark, sql_root), sql_root, oracles.oracle_sql("user_retention"))


FIELDS = [
    forms.Field("name", required=True, values=("a", "b")),
    forms.Field("big", "bigint", required=True, least=1),
    forms.Field("small", "int", most=5),
    forms.Field("real", "double", least=0),
    forms.Field("money", "decimal(12,2)"),
    forms.Field("on", "boolean"),
    forms.Field("at", "datetime"),
]


@pytest.mark.parametrize(
    "given,values,errors",
    [
        ({"name": " a ", "big": "9007199254740995", "on": "T"}, ("a", 9007199254740995, 0, 0.0, 0, True, None), None),
        ({"name": "A", "big": "0"}, ("A", 0, 0, 0.0, 0, False, None), "name: must be one of: a, b; big: must be >= 1"),
        ({"big": " ", "small": "6", "real": "-1e1"}, ("", 0, 6, -10.0, 0, False, None), "name: is required; big: is required; small: must be <= 5; real: must be >= 0"),
        (
            {"name": "b", "big": "1 ", "small": "2.0", "real": "x", "money": "1,5", "on": "yes", "at": "2025-02-30T10:00"},
            ("b", 0, 0, 0.0, 0, False, None),
            "big: must be an integer; small: must be an integer; real: must be a number; money: must be a number; "
            "on: must be true/false; at: must be datetime-local (e.g., 2006-01-02T15:04[:05])",
        ),
        ({"name": "b", "big": "+7", "money": "2.345", "at": "2025-02-03T10:00:09"}, ("b", 7, 0, 0.0, Decimal("2.35"), False, dt.datetime(2025, 2, 3, 10, 0, 9)), None),
    ],
)
def test_form_fields(spark, given, values, errors):
    """Forms made up for the test."""
    rows = spark.createDataFrame([(given,)], "fields map<string,string>")
    got = forms.read_forms(rows, FIELDS, lambda name: F.try_element_at("fields", F.lit(name))).first()
    assert tuple(got)[:-1] == values and got["errors"] == (errors and "invalid input: " + errors)


def test_retention_without_logs_has_no_rows(spark, scratch):
    for name in ("app_user", "habit", "habit_log"):
        spark.createDataFrame([], schemas.ALL_TABLES[name]).write.parquet(f"{scratch}/{name}.parquet")
    assert engagement.user_retention(spark, scratch).count() == 0
    assert engagement.weekly_digest(spark, scratch, scratch + "/out").count() == 0
