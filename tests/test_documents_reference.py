"""Export documents, login sessions and latency percentiles against plain-Python readings."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re
import urllib.parse
import zoneinfo
from collections import defaultdict

import pytest

from cadence.operators import sessions
from cadence.sources.tables import Tables

from conftest import data_dir

ZONES = set(zoneinfo.available_timezones()) - {"Factory", "localtime"}
UTC = dt.timezone.utc


def roots():
    out = [os.path.join(data_dir(), "sf0.001")]
    odd = os.path.join(data_dir(), "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


def _utc(t):
    return t.replace(tzinfo=UTC) if t.tzinfo is None else t


def display(local: dt.datetime) -> str:
    hour = local.hour % 12 or 12
    return f"{local.strftime('%b')} {local.day}, {local.year} at {hour}:{local.minute:02d}{'am' if local.hour < 12 else 'pm'}"


@pytest.mark.parametrize("root", roots())
def test_login_sessions_match_plain_reading(spark, root):
    t = Tables(spark, root)
    users = {}
    for u in t.app_user.collect():
        if u.username is not None:
            users.setdefault(u.username, u.id)
    want = {}
    for r in t.request_record.collect():
        if r.method != "POST" or r.path != "/login" or r.status_code != 303:
            continue
        name = None
        for pair in (r.body or "").split("&"):
            if ";" in pair or pair == "" or re.search(r"%(?![0-9A-Fa-f]{2})", pair):
                continue
            key, _, value = pair.partition("=")
            if urllib.parse.unquote_plus(key) == "username":
                name = urllib.parse.unquote_plus(value)
                break
        if name is not None and name in users:
            want[r.record_id] = (users[name], _utc(r.ts), _utc(r.ts) + dt.timedelta(hours=720))
    got = {r.record_id: (r.user_id, _utc(r.created_at), _utc(r.expires_at)) for r in sessions.open_sessions(t.request_record, t.app_user).collect()}
    assert got == want
