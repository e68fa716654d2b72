"""Access-log classification, redaction, attribution and session jobs."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from cadence.functions import zones
from cadence.operators import sessions
from cadence.sources import schemas
from cadence.sources.tables import Tables

UTC = dt.timezone.utc


def _records(spark, rows):
    base = dict(
        ts=dt.datetime(2025, 1, 1, 12, tzinfo=UTC), method="GET", path="/", query="", remote_addr="192.0.2.1:1000",
        status_code=200, response_bytes=10, duration_ns=1_000_000, headers={}, body=None, session_token=None,
    )
    full = []
    for i, r in enumerate(rows, start=1):
        d = {**base, **r, "record_id": i}
        full.append(tuple(d[f.name] for f in schemas.REQUEST_RECORD.fields))
    return spark.createDataFrame(full, schemas.REQUEST_RECORD)


def test_open_sessions_tokens_unique(spark):
    users = spark.createDataFrame([(1, "al"), (2, "Bo b")], "id long, username string")
    # Made-up login form bodies for the test.
    df = _records(
        spark,
        [
            {"method": "POST", "path": "/login", "status_code": 303, "body": "username=al&password=x"},
            {"method": "POST", "path": "/login", "status_code": 303, "body": "username=Bo+b&username=al"},
            {"method": "POST", "path": "/login", "status_code": 200, "body": "username=al"},
            {"method": "POST", "path": "/login", "status_code": 303, "body": "username=AL"},
        ],
    )
    got = {r.record_id: r for r in sessions.open_sessions(df, users).collect()}
    assert set(got) == {1, 2} and got[2].user_id == 2
    assert got[1].session_token != got[2].session_token
    assert got[1].expires_at - got[1].created_at == dt.timedelta(hours=720)


def test_revoke_all_sessions_of_users(spark, small_root):
    from cadence.sources.tables import Tables

    t = Tables(spark, small_root)
    some = t.user_sessions.select("user_id").distinct().limit(3)
    deleted, remaining = sessions.revoked_for_users(t.user_sessions, some)
    assert deleted.count() + remaining.count() == t.user_sessions.count()
    assert remaining.join(some, "user_id", "left_semi").count() == 0


def test_linked_zone_names_are_zones(spark):
    row = spark.sql("select timestamp'2025-03-01 20:00:00Z' t").select(zones.local_date(F.col("t"), F.lit("ROC")), zones.is_valid_zone(F.lit("ROC"))).first()
    assert str(row[0]) == "2025-03-02" and row[1]
