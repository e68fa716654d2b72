"""Login sessions: creation from login requests, revocation and expiry.

Tokens must be unguessable yet identical when a task is retried, so each
token is a SHA-256 of the login record under a per-run secret chosen on
the driver: retries of the same job reuse the secret, and nobody without it
can derive a token from the record.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions import http

SESSION_HOURS = 720


def purge_expired(user_sessions: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Sessions that expire at or after ``as_of``; earlier ones are dropped."""
    return user_sessions.where(F.col("expires_at") >= F.lit(as_of))


def logout_tokens(records: DataFrame) -> DataFrame:
    """Distinct non-empty tokens presented on logout requests."""
    return (
        records.where((F.col("path") == "/logout") & F.col("session_token").isNotNull() & (F.col("session_token") != ""))
        .select("session_token")
        .distinct()
    )


def revoked(user_sessions: DataFrame, records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(deleted sessions, remaining sessions)`` after the logouts in ``records``."""
    tokens = logout_tokens(records)
    return (
        user_sessions.join(tokens, "session_token", "left_semi"),
        user_sessions.join(tokens, "session_token", "left_anti"),
    )


def revoked_for_users(user_sessions: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(deleted, remaining)`` sessions after revoking every session of ``users.user_id``."""
    ids = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return (
        user_sessions.join(ids, "user_id", "left_semi"),
        user_sessions.join(ids, "user_id", "left_anti"),
    )


def _uuid_text(hex64) -> F.Column:
    return F.concat_ws(
        "-",
        F.substring(hex64, 1, 8),
        F.substring(hex64, 9, 4),
        F.substring(hex64, 13, 4),
        F.substring(hex64, 17, 4),
        F.substring(hex64, 21, 12),
    )


def logins(records: DataFrame, app_user: DataFrame) -> DataFrame:
    """Successful logins: POST /login answered 303 whose form username is stored."""
    candidates = records.where(
        (F.col("method") == "POST") & (F.col("path") == "/login") & (F.col("status_code") == 303)
    ).select("record_id", "ts", http.form_field(F.col("body"), "username").alias("_username"))
    users = app_user.select(F.col("id").alias("user_id"), F.col("username").alias("_username"))
    return candidates.join(users, "_username", "inner").drop("_username")


def open_sessions(records: DataFrame, app_user: DataFrame, secret: str | None = None) -> DataFrame:
    """One new session per successful login, expiring 720 hours later."""
    return signed_in(logins(records, app_user), secret)


def signed_in(found: DataFrame, secret: str | None = None) -> DataFrame:
    """A session for each row (record_id, user_id, ts) that signs a user in.

    The token is the hex SHA-256 of the secret and the record id, unique per
    record; the session id is a UUID-shaped digest of the token.
    """
    key = secret or secrets.token_hex(32)
    token = F.sha2(F.concat_ws(":", F.lit(key), F.lit("token"), F.col("record_id").cast("string")), 256)
    sid = _uuid_text(F.sha2(F.concat_ws(":", F.lit(key), F.lit("id"), F.col("record_id").cast("string")), 256))
    return found.select(
        "record_id",
        "user_id",
        token.alias("session_token"),
        sid.alias("id"),
        F.col("ts").alias("created_at"),
        (F.col("ts") + F.expr(f"INTERVAL {SESSION_HOURS} HOURS")).alias("expires_at"),
    )


def as_stored_sessions(new_sessions: DataFrame) -> DataFrame:
    """New sessions in the stored ``user_sessions`` shape."""
    return new_sessions.select(
        "id", "user_id", "session_token", "expires_at", "created_at", F.col("created_at").alias("updated_at")
    )
