"""Declared schemas of the stored tables and the raw inputs.

Every scan goes through these: a missing column or one of an incompatible
type fails the job instead of being inferred or silently cast.
"""

from __future__ import annotations

from pyspark.sql import types as T

AMOUNT = T.DecimalType(12, 2)
WIDE_AMOUNT = T.DecimalType(18, 2)

APP_USER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("tz", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("username", T.StringType()),
        T.StructField("password_hash", T.StringType()),
    ]
)

HABIT_SETTINGS = [
    T.StructField("name", T.StringType()),
    T.StructField("unit_label", T.StringType()),
    T.StructField("agg", T.StringType()),
    T.StructField("target_per_period", AMOUNT),
    T.StructField("per_log_default_qty", AMOUNT),
    T.StructField("period", T.StringType()),
    T.StructField("week_start_dow", T.IntegerType()),
    T.StructField("month_anchor_day", T.IntegerType()),
    T.StructField("rolling_len_days", T.IntegerType()),
    T.StructField("anchor_date", T.DateType()),
    T.StructField("tz", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
]

HABIT = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("user_id", T.LongType())]
    + HABIT_SETTINGS
    + [T.StructField("created_at", T.TimestampType())]
)

HABIT_LOG = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("habit_id", T.LongType()),
        T.StructField("occurred_at", T.TimestampType()),
        T.StructField("quantity", AMOUNT),
        T.StructField("note", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

USER_SESSIONS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_token", T.StringType()),
        T.StructField("expires_at", T.TimestampType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

SIGNUP = T.StructType(
    [
        T.StructField("signup_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("username", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("tz", T.StringType()),
        T.StructField("password_hash", T.StringType()),
    ]
)

HABIT_CHANGE = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("action", T.StringType()),
        T.StructField("habit_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("unit_label", T.StringType()),
        T.StructField("agg", T.StringType()),
        T.StructField("target_per_period", WIDE_AMOUNT),
        T.StructField("per_log_default_qty", AMOUNT),
        T.StructField("period", T.StringType()),
        T.StructField("week_start_dow", T.IntegerType()),
        T.StructField("month_anchor_day", T.IntegerType()),
        T.StructField("rolling_len_days", T.IntegerType()),
        T.StructField("anchor_date", T.DateType()),
        T.StructField("tz", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
    ]
)

LOG_CHANGE = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("action", T.StringType()),
        T.StructField("log_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("habit_id", T.LongType()),
        T.StructField("occurred_at", T.TimestampType()),
        T.StructField("quantity", AMOUNT),
        T.StructField("note", T.StringType()),
    ]
)

LOG_SUBMISSION = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

REQUEST_RECORD = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("method", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("remote_addr", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("response_bytes", T.LongType()),
        T.StructField("duration_ns", T.LongType()),
        T.StructField("headers", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
        T.StructField("body", T.StringType()),
        T.StructField("session_token", T.StringType()),
    ]
)

IMPORT_DOC = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("uploaded_at", T.TimestampType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

STORED_TABLES = {
    "app_user": APP_USER,
    "habit": HABIT,
    "habit_log": HABIT_LOG,
    "user_sessions": USER_SESSIONS,
}

RAW_INPUTS = {
    "signup": SIGNUP,
    "habit_change": HABIT_CHANGE,
    "log_change": LOG_CHANGE,
    "log_submission": LOG_SUBMISSION,
    "request_record": REQUEST_RECORD,
    "import_doc": IMPORT_DOC,
}

ALL_TABLES = {**STORED_TABLES, **RAW_INPUTS}

