"""Mutations and ordered change sets against brute-force sequential references."""

from __future__ import annotations

import decimal
import os

import pytest
from pyspark.sql import functions as F

from cadence.operators import  mutations
from cadence.plans import mutations as jobs
from cadence.plans import oracles
from cadence.sources.tables import Tables

from compare import assert_same
from conftest import data_dir


def roots():
    out = [os.path.join(data_dir(), "sf0.001")]
    odd = os.path.join(data_dir(), "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", ["delete_logs", "delete_habits", "deactivate_habits"])
def test_matches_reference_sql(spark, sql_root, name):
    assert_same(getattr(jobs, name)(spark, sql_root), sql_root, oracles.oracle_sql(name))


def _rows(df):
    return [r.asDict() for r in df.collect()]


def brute_log_changes(logs, habits, change_rows):
    """Apply log changes one at a time in change_id order, as plainly as possible."""
    owner = {h["id"]: h["user_id"] for h in habits}
    state = {}
    for log in logs:
        state.setdefault(log["id"], dict(log))
    seen = set()
    outcomes = {}
    for c in sorted(change_rows, key=lambda r: r["change_id"]):
        if c["change_id"] in seen:
            continue
        seen.add(c["change_id"])
        log = state.get(c["log_id"])
        if log is None:
            outcome = "noop"
        elif c["user_id"] is not None and owner.get(log["habit_id"]) != c["user_id"]:
            outcome = "not_owner"
        elif c["action"] == "update":
            if c["habit_id"] not in owner:
                outcome = "unknown_habit"
            elif c["occurred_at"] is None:
                outcome = "bad_time"
            elif c["quantity"] is None or c["quantity"] < 0:
                outcome = "bad_quantity"
            else:
                outcome = "applied"
                log.update(habit_id=c["habit_id"], occurred_at=c["occurred_at"], quantity=c["quantity"], note=c["note"])
        elif c["action"] == "delete":
            outcome = "applied"
            del state[c["log_id"]]
        else:
            outcome = "noop"
        outcomes[c["change_id"]] = outcome
    return outcomes, state


def brute_register(users, signups):
    def trim(s):
        if s is None:
            return None
        s = s.strip(" \t\n\r\x0b\x0c                　﻿\x85\x1c\x1d\x1e\x1f")
        return s or None

    import zoneinfo

    valid = set(zoneinfo.available_timezones()) - {"Factory", "localtime"}
    taken_u = {u["username"] for u in users if u["username"] is not None}
    taken_e = {u["email"].lower() for u in users if u["email"] is not None}
    seen, out = set(), {}
    for s in sorted(signups, key=lambda r: r["signup_id"]):
        if s["signup_id"] in seen:
            continue
        seen.add(s["signup_id"])
        u, e = trim(s["username"]), trim(s["email"])
        tz_blank = trim(s["tz"]) is None
        if u is None:
            reason = "missing_username"
        elif e is None:
            reason = "missing_email"
        elif len(u) > 50:
            reason = "username_too_long"
        elif not tz_blank and s["tz"] not in valid:
            reason = "bad_zone"
        elif u in taken_u:
            reason = "username_taken"
        elif e.lower() in taken_e:
            reason = "email_taken"
        else:
            reason = None
            taken_u.add(u)
            taken_e.add(e.lower())
        out[s["signup_id"]] = reason
    return out


def brute_habit_changes(habits, users, change_rows):
    """Owner and existence bookkeeping of habit changes applied in order."""
    state = {h["id"]: {"owner": h["user_id"]} for h in habits}
    user_ids = {u["id"] for u in users}
    seen, out = set(), {}
    for c in sorted(change_rows, key=lambda r: r["change_id"]):
        if c["change_id"] in seen or c["habit_id"] is None:
            continue
        seen.add(c["change_id"])
        h = state.get(c["habit_id"])
        if c["action"] == "create":
            if c["user_id"] not in user_ids:
                out[c["change_id"]] = "unknown_user"
            elif h is not None:
                out[c["change_id"]] = "duplicate_id"
            else:
                out[c["change_id"]] = "static"
        elif h is None:
            out[c["change_id"]] = "unknown_habit"
        elif c["user_id"] is not None and c["user_id"] != h["owner"]:
            out[c["change_id"]] = "not_owner"
        else:
            out[c["change_id"]] = "static"
        if out[c["change_id"]] == "static":
            if c["action"] == "create":
                state[c["habit_id"]] = {"owner": c["user_id"], "pending": c["change_id"]}
            elif c["action"] == "delete":
                del state[c["habit_id"]]
    return out


def test_delete_users_leaves_no_orphans(spark, small_root, scratch):
    t = Tables(spark, small_root)
    targets = t.app_user.where(F.pmod("id", F.lit(50)) == 7).select(F.col("id").alias("user_id"))
    summary = {r.table_name: r for r in jobs.delete_users_of(spark, small_root, targets, output=scratch).collect()}
    habit = spark.read.parquet(f"{scratch}/habit.parquet")
    logs = spark.read.parquet(f"{scratch}/habit_log.parquet")
    assert habit.join(targets, "user_id", "left_semi").count() == 0
    doomed = t.habit.join(targets, "user_id", "left_semi").select(F.col("id").alias("habit_id"))
    assert logs.join(doomed, "habit_id", "left_semi").count() == 0
    for r in summary.values():
        assert r.rows_before - r.rows_deleted == r.rows_after


def test_update_logs_latest_valid_wins(spark):
    logs = spark.createDataFrame(
        [(1, 10, None, decimal.Decimal("1.00"), "n", None)],
        "id long, habit_id long, occurred_at timestamp, quantity decimal(12,2), note string, created_at timestamp",
    ).withColumn("occurred_at", F.lit("2025-01-01 10:00:00").cast("timestamp"))
    habits = spark.createDataFrame([(10, 5), (11, 5)], "id long, user_id long")
    change_rows = [
        (1, "update", 1, None, 11, "2025-01-02 10:00:00", "2.00", None),
        (2, "update", 1, 6, 11, "2025-01-03 10:00:00", "3.00", "x"),
        (3, "update", 1, 5, 99, "2025-01-04 10:00:00", "4.00", "y"),
        (4, "update", 1, None, 10, "2025-01-05 10:00:00", "-1.00", "z"),
    ]
    ch = spark.createDataFrame(change_rows, "change_id long, action string, log_id long, user_id long, habit_id long, t string, q string, note string").select(
        "change_id", F.lit(None).cast("timestamp").alias("changed_at"), "action", "log_id", "user_id", "habit_id",
        F.col("t").cast("timestamp").alias("occurred_at"), F.col("q").cast("decimal(12,2)").alias("quantity"), "note",
    )
    got = mutations.update_logs(ch, logs, habits.select("id", "user_id")).collect()
    assert len(got) == 1 and got[0].habit_id == 11 and got[0].quantity == decimal.Decimal("2.00") and got[0].note is None
