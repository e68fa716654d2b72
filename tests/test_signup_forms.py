"""Sign-up forms against a plain walk over the posts in order of arrival."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
from urllib.parse import parse_qsl

import pytest

from cadence.operators import signup_forms
from cadence.sources import schemas

START = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
FORM, JSON = "application/x-www-form-urlencoded", "application/json"


def read_form(row):
    kind = next((v[0] for k, v in (row["headers"] or {}).items() if k.lower() == "content-type" and v), "").split(";")[0].strip().lower()
    query = dict(reversed(parse_qsl(row["query"] or "", keep_blank_values=True)))
    if kind == JSON:
        try:
            found = json.loads(row["body"] or "")
        except ValueError:
            found = {}
        found = {k: v for k, v in found.items() if v is not None} if isinstance(found, dict) else {}
        found = {k: str(v).lower() if isinstance(v, bool) else f"{v:.15g}" if isinstance(v, (int, float)) else v for k, v in found.items()}
    else:
        found = query | (dict(reversed(parse_qsl(row["body"] or "", keep_blank_values=True))) if kind == FORM else {})
    return [found.get(name, "").strip() for name in signup_forms.FIELDS]


def walk(records, users):
    names, emails, out = {u["username"] for u in users}, {u["email"].lower() for u in users if u["email"]}, {}
    for row in sorted((r for r in records if (r["method"], r["path"]) == ("POST", "/signup")), key=lambda r: (r["ts"], r["record_id"])):
        name, email, password, again, zone = read_form(row)
        if not (name and email and password and again):
            message = "All fields are required"
        elif password != again:
            message = "Passwords do not match"
        elif name in names:
            message = "Username already exists"
        elif len(name) > 50 or email.lower() in emails:
            message = "Failed to create account. Username or email may already exist."
        else:
            message = None
            names.add(name), emails.add(email.lower())
        out[row["record_id"]] = (name, email, zone or "America/Toronto", message)
    return out


def answers(decided):
    return {r["record_id"]: (r["username"], r["email"], r["tz"], r["message"]) for r in decided}


@pytest.fixture(scope="module")
def posts(spark):
    """Sign-up posts, names and passwords made up for the test."""

    def form(name, email, word="pw-1", again=None, more=""):
        return f"username={name}&email={email}&password={word}&confirm_password={again or word}{more}"

    bodies = [
        (FORM, form("ann", "ann%40x.org", more="&timezone=Europe%2FParis"), ""),
        (FORM, form("ann", "other%40x.org"), ""),
        (FORM, form("ben", "ANN%40x.org"), ""),
        (FORM, form("ben", "ben%40x.org"), ""),  # free, as the earlier ben was rejected
        (FORM, form("Ben", "ben2%40x.org", "a", "b"), ""),
        (FORM, form("stored", "new%40x.org"), ""),
        (FORM, form("new", "STORED%40x.org"), ""),
        (FORM, form("n" * 51, "long%40x.org"), ""),
        (FORM, form("late", "long%40x.org", more="&timezone=+"), ""),
        (FORM, "username=query&password=p&confirm_password=p", "email=q%40x.org&username=ignored"),
        (FORM, "username=&email=e&password=p&confirm_password=p", "username=present"),
        (None, None, form("all-query", "aq%40x.org")),
        (None, None, ""),
        ("Application/JSON; charset=utf-8", '{"username": " json\\u2003", "email": 1234567890.5, "password": true, "confirm_password": "true", "timezone": null}', ""),
        (JSON, '{"username": "x"', form("unused", "unused%40x.org")),
        (JSON, "[1]", ""),
    ]
    rows = [
        (100 + k, START + dt.timedelta(seconds=k // 2), "POST", "/signup", query, "", 500, 0, 0, {"content-TYPE": [kind]} if kind else {}, body, None)
        for k, (kind, body, query) in enumerate(bodies)
    ]
    rows += [(99, START, "GET", "/signup", "", "", 200, 0, 0, {}, None, None), (98, START, "POST", "/signup/", "", "", 200, 0, 0, {}, None, None)]
    users = spark.createDataFrame([(7, "Stored@x.org", "UTC", START, "stored", "h"), (9, None, "UTC", START, "no-mail", "h")], schemas.APP_USER)
    return spark.createDataFrame(rows, schemas.REQUEST_RECORD), users


def test_posts_are_answered_in_order(posts):
    records, users = posts
    forms = signup_forms.posted_forms(records)
    decided = signup_forms.decide(forms, users, taken=50).collect()
    assert answers(decided) == walk(records.collect(), users.collect())
    accepted = {r["username"]: r["user_id"] for r in decided if r["message"] is None}
    assert set(accepted) == {"ann", "ben", "late", "query", "all-query", "json"}
    assert len(set(accepted.values())) == 6 and min(accepted.values()) > 50
    assert all(r["user_id"] is None for r in decided if r["message"])


def test_only_hashes_of_passwords_are_kept(posts):
    records, users = posts
    forms = signup_forms.posted_forms(records).where("username in ('ann', 'ben', 'json')")
    decided = signup_forms.decide(forms, users)
    assert not {"password", "confirm_password"} & set(decided.columns)
    found = {r["username"]: r["password_hash"] for r in signup_forms.new_users(decided, forms, "a secret").collect()}
    again = {r["username"]: r["password_hash"] for r in signup_forms.new_users(decided, forms, "a secret").collect()}
    assert found == again and found["ann"] != found["ben"]
    for name, word in {"ann": "pw-1", "ben": "pw-1", "json": "true"}.items():
        _, n, r, p, salt, digest = found[name].split("$")
        assert hashlib.scrypt(word.encode(), salt=bytes.fromhex(salt), n=int(n), r=int(r), p=int(p), dklen=32).hex() == digest
