"""Export restores and habit creates against plain-Python readings of the rules."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os
import re
import zoneinfo

import pytest

from cadence.operators import mutations
from cadence.sources.tables import Tables

from conftest import data_dir

ZONES = set(zoneinfo.available_timezones()) - {"Factory", "localtime"}
LIMIT = decimal.Decimal(10_000_000_000)


def rounded(x):
    return decimal.Decimal(repr(float(x))).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)


def parse(body):
    text = body.strip(" \t\n\r")
    if not (text.startswith("{") and text.endswith("}")):
        return None, "not_json"
    try:
        doc = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None, "not_json"
    if not isinstance(doc, dict):
        return None, "not_json"
    if not isinstance(doc.get("habits"), list):
        return None, "habits_not_array"
    if not isinstance(doc.get("logs"), list):
        return None, "logs_not_array"
    return doc, None


def text(e, k):
    v = e.get(k) if isinstance(e, dict) else None
    return v if isinstance(v, str) else None


def number(e, k):
    v = e.get(k) if isinstance(e, dict) else None
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def restore_outcomes(docs, users):
    out = {}
    for d in docs:
        doc, reason = parse(d["body"])
        if reason:
            out[(d["doc_id"], "rejected", None)] = reason
            continue
        tz = users.get(d["user_id"], "__missing__")
        known = d["user_id"] in users
        created = {}
        for i, e in enumerate(doc["habits"]):
            name, goal = text(e, "name"), number(e, "goal")
            g = rounded(goal if goal is not None else 0.0)
            if not known:
                o = "unknown_user"
            elif name is None or name == "":
                o = "bad_name"
            elif abs(g) >= LIMIT:
                o = "bad_goal"
            else:
                o = "created"
                created.setdefault(text(e, "id"), i)
            out[(d["doc_id"], "habit", i)] = o
        for i, e in enumerate(doc["logs"]):
            date, qty = text(e, "date"), number(e, "qty")
            if not known:
                o = "unknown_user"
            elif text(e, "habitId") is None or text(e, "habitId") not in created:
                o = "unknown_habit"
            elif date is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}", date, re.ASCII) or not _valid(date):
                o = "bad_date"
            elif qty is None or rounded(qty) < 0 or abs(rounded(qty)) >= LIMIT:
                o = "bad_qty"
            elif tz not in ZONES:
                o = "bad_zone"
            else:
                o = "created"
            out[(d["doc_id"], "log", i)] = o
    return out


def _valid(date):
    try:
        dt.datetime.strptime(date, "%Y-%m-%dT%H:%M")
        return True
    except ValueError:
        return False


def roots():
    out = [os.path.join(data_dir(), "sf0.001")]
    odd = os.path.join(data_dir(), "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("root", roots())
def test_creates_match_plain_reading(spark, root):
    t = Tables(spark, root)
    checked = mutations.create_habits(t.habit_change, t.habit, t.app_user)
    got = {r.change_id: (r.outcome, r.new_habit_id) for r in checked.collect()}
    users = {u.id for u in t.app_user.collect()}
    stored = {h.id for h in t.habit.collect()}
    rows = {}
    for c in t.habit_change.collect():
        if c.action == "create":
            rows.setdefault(c.change_id, c.asDict())
    base = max(list(stored) + [c["habit_id"] for c in rows.values() if c["habit_id"] is not None] + [0])
    low = min(rows) if rows else 0
    for cid, c in rows.items():
        c = {**c, **{k: v for k, v in {"agg": "sum", "target_per_period": decimal.Decimal(1), "per_log_default_qty": decimal.Decimal(1),
                                       "period": "daily", "week_start_dow": 1, "month_anchor_day": 1,
                                       "anchor_date": dt.date(1970, 1, 5), "is_active": True}.items() if c[k] is None}}
        if c["user_id"] not in users:
            o = "unknown_user"
        elif c["habit_id"] is not None and c["habit_id"] in stored:
            o = "duplicate_id"
        elif c["name"] is None or c["name"] == "":
            o = "bad_name"
        elif (c["agg"] not in ("sum", "count", "boolean") or c["period"] not in ("daily", "weekly", "monthly", "rolling")
              or not 0 <= c["week_start_dow"] <= 6 or not 1 <= c["month_anchor_day"] <= 28
              or (c["rolling_len_days"] is not None and c["rolling_len_days"] < 1) or abs(c["target_per_period"]) >= LIMIT):
            o = "bad_value"
        elif c["tz"] is not None and c["tz"] not in ZONES:
            o = "bad_zone"
        else:
            o = "created"
        new_id = (c["habit_id"] if c["habit_id"] is not None else base + cid - low + 1) if o == "created" else None
        assert got[cid] == (o, new_id), cid
    assert set(got) == set(rows)
