"""Schema defaults and constraint checks as DataFrame jobs.

A database fails a whole statement on the first violation; here every row
is checked against every rule at once, and tables are split into accepted
and violating rows with the reasons attached.  Rule lists are built as
``array_compact(array(when(broken, rule), ...))`` so all rules of a row are
evaluated in one generated projection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions import text, zones

AGG_VALUES = ["sum", "count", "boolean"]
PERIOD_VALUES = ["daily", "weekly", "monthly", "rolling"]
AMOUNT_LIMIT = 10_000_000_000  # decimal(12,2) holds magnitudes below 10^10
USERNAME_MAX = 50
TEXT_MAX = 255

# Column defaults of new habits.
HABIT_DEFAULTS = {
    "agg": "sum",
    "target_per_period": 1,
    "per_log_default_qty": 1,
    "period": "daily",
    "week_start_dow": 1,
    "month_anchor_day": 1,
    "anchor_date": dt.date(1970, 1, 5),
    "is_active": True,
}

# Settings of a habit row, in declared order.
SETTINGS = [
    "name", "unit_label", "agg", "target_per_period", "per_log_default_qty", "period",
    "week_start_dow", "month_anchor_day", "rolling_len_days", "anchor_date", "tz", "is_active",
]

# Settings that may not be NULL.
REQUIRED_SETTINGS = [
    "name", "agg", "target_per_period", "per_log_default_qty", "period",
    "week_start_dow", "month_anchor_day", "anchor_date", "is_active",
]


def distinct_changes(changes: DataFrame, key: str = "change_id") -> DataFrame:
    """Exact repeats (rows equal in ``key``) collapsed to one row."""
    return changes.dropDuplicates([key])


def with_defaults(rows: DataFrame) -> DataFrame:
    """NULL settings replaced by the schema defaults; other values unchanged."""
    out = rows
    for name, default in HABIT_DEFAULTS.items():
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(default)).cast(rows.schema[name].dataType))
    return out


def rule(broken: Column, name: str) -> Column:
    return F.when(F.coalesce(broken, F.lit(False)), F.lit(name))


def setting_violations(required: list[str] = REQUIRED_SETTINGS) -> list[Column]:
    """Rule columns for habit settings: nulls, enums, ranges, overflow, zone."""
    rules = [rule(F.col(c).isNull(), f"null:{c}") for c in required]
    rules += [
        rule(~F.col("agg").isin(AGG_VALUES), "enum:agg"),
        rule(~F.col("period").isin(PERIOD_VALUES), "enum:period"),
        rule(~F.col("week_start_dow").between(0, 6), "range:week_start_dow"),
        rule(~F.col("month_anchor_day").between(1, 28), "range:month_anchor_day"),
        rule(F.col("rolling_len_days") < 1, "range:rolling_len_days"),
        rule(F.abs(F.col("target_per_period")) >= AMOUNT_LIMIT, "overflow:target_per_period"),
        rule(F.abs(F.col("per_log_default_qty")) >= AMOUNT_LIMIT, "overflow:per_log_default_qty"),
        rule(F.col("tz").isNotNull() & ~zones.is_valid_zone(F.col("tz")), "zone:tz"),
    ]
    return rules


def violations(rules: list[Column]) -> Column:
    """Sorted list of the names of broken rules."""
    return F.array_sort(F.array_compact(F.array(*rules)))


def check_constraints(changes: DataFrame) -> DataFrame:
    """Broken schema rules of incoming create (after defaults) and update rows."""
    rows = distinct_changes(changes).where(F.col("action").isin("create", "update"))
    creates = with_defaults(rows.where(F.col("action") == "create"))
    updates = rows.where(F.col("action") == "update")
    both = creates.unionByName(updates)
    return both.select("change_id", violations(setting_violations()).alias("violations"))


def trim_text(col: Column) -> Column:
    """Surrounding white space removed."""
    return F.regexp_replace(col, "^" + text.WHITESPACE + "+|" + text.WHITESPACE + "+$", "")


def trimmed(col: Column) -> Column:
    """Surrounding white space removed; blank becomes NULL."""
    t = trim_text(col)
    return F.when(t != "", t)


def check_unique(signup: DataFrame, app_user: DataFrame) -> DataFrame:
    """Sign-up requests whose trimmed username or email clashes.

    A clash is with a stored account or with another request.  Counting
    requests per key is one aggregation; the stored keys are semi-joined.
    """
    req = signup.dropDuplicates(["signup_id"]).select(
        "signup_id", trimmed(F.col("username")).alias("_u"), F.lower(trimmed(F.col("email"))).alias("_e")
    )
    stored_u = app_user.select(F.col("username").alias("_u")).where(F.col("_u").isNotNull()).distinct()
    stored_e = app_user.select(F.lower("email").alias("_e")).where(F.col("_e").isNotNull()).distinct()
    u_counts = req.where(F.col("_u").isNotNull()).groupBy("_u").agg(F.count(F.lit(1)).alias("_nu"))
    e_counts = req.where(F.col("_e").isNotNull()).groupBy("_e").agg(F.count(F.lit(1)).alias("_ne"))
    flagged = (
        req.join(u_counts, "_u", "left")
        .join(e_counts, "_e", "left")
        .join(stored_u.withColumn("_su", F.lit(True)), "_u", "left")
        .join(stored_e.withColumn("_se", F.lit(True)), "_e", "left")
    )
    u_clash = F.col("_u").isNotNull() & ((F.col("_nu") > 1) | F.col("_su").isNotNull())
    e_clash = F.col("_e").isNotNull() & ((F.col("_ne") > 1) | F.col("_se").isNotNull())
    return flagged.select(
        "signup_id",
        F.coalesce(u_clash, F.lit(False)).alias("username_clash"),
        F.coalesce(e_clash, F.lit(False)).alias("email_clash"),
    ).where(F.col("username_clash") | F.col("email_clash"))


def orphans(child: DataFrame, child_table: str, column: str, parent_keys: DataFrame) -> DataFrame:
    """Non-NULL values of ``child.column`` without a parent, with row counts.

    Child rows are counted per value first (map-side partial aggregation),
    then the much smaller value table is anti-joined to the parent keys.
    """
    counts = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    missing = counts.join(parent_keys.select(F.col("key").alias("value")), "value", "left_anti")
    return missing.select(
        F.lit(child_table).alias("child_table"),
        F.lit(column).alias("child_column"),
        F.col("value").cast("bigint").alias("value"),
        "rows",
    )


def check_foreign_keys(tables) -> DataFrame:
    """References that point at no stored parent, across stored tables and raw inputs."""
    users = tables.app_user.select(F.col("id").alias("key"))
    habits = tables.habit.select(F.col("id").alias("key"))
    logs = tables.habit_log.select(F.col("id").alias("key"))
    parts = [
        orphans(tables.habit, "habit", "user_id", users),
        orphans(tables.user_sessions, "user_sessions", "user_id", users),
        orphans(tables.habit_change, "habit_change", "user_id", users),
        orphans(tables.log_change, "log_change", "user_id", users),
        orphans(tables.log_submission, "log_submission", "user_id", users),
        orphans(tables.import_doc, "import_doc", "user_id", users),
        orphans(tables.habit_log, "habit_log", "habit_id", habits),
        orphans(tables.log_change, "log_change", "habit_id", habits),
        orphans(tables.habit_change.where(F.col("action") != "create"), "habit_change", "habit_id", habits),
        orphans(tables.log_change, "log_change", "log_id", logs),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _first_key(df: DataFrame) -> Column:
    return F.col(df.columns[0]).cast("string")


def _unique_rule(df: DataFrame, key: Column, rule_name: str) -> DataFrame:
    """Rows whose ``key`` (non-NULL) is shared with another row."""
    keyed = df.withColumn("_k", key).where(F.col("_k").isNotNull())
    dup = keyed.groupBy("_k").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_k")
    return keyed.join(dup, "_k", "left_semi").select(_first_key(df).alias("row_key"), F.lit(rule_name).alias("rule"))


def _row_rules(df: DataFrame, rules: list[Column]) -> DataFrame:
    return df.select(_first_key(df).alias("row_key"), F.explode(F.array_compact(F.array(*rules))).alias("rule"))


def _nulls(df: DataFrame, columns: list[str]) -> list[Column]:
    return [rule(F.col(c).isNull(), f"null:{c}") for c in columns]


def table_violations(tables) -> DataFrame:
    """One row per ``(table_name, row_key, rule)`` broken in the stored snapshot."""
    u, h, lg, s = tables.app_user, tables.habit, tables.habit_log, tables.user_sessions
    user_rules = _row_rules(
        u,
        _nulls(u, ["id", "tz", "created_at", "username", "password_hash"])
        + [
            rule(F.length("username") > USERNAME_MAX, "length:username"),
            rule(F.length("password_hash") > TEXT_MAX, "length:password_hash"),
            rule(~zones.is_valid_zone(F.col("tz")), "zone:tz"),
        ],
    )
    habit_rules = _row_rules(
        h,
        _nulls(h, ["id", "user_id", "name", "agg", "target_per_period", "per_log_default_qty", "period",
                   "week_start_dow", "month_anchor_day", "anchor_date", "is_active", "created_at"])
        + [
            rule(~F.col("agg").isin(AGG_VALUES), "enum:agg"),
            rule(~F.col("period").isin(PERIOD_VALUES), "enum:period"),
            rule(~F.col("week_start_dow").between(0, 6), "range:week_start_dow"),
            rule(~F.col("month_anchor_day").between(1, 28), "range:month_anchor_day"),
            rule(F.col("rolling_len_days") < 1, "range:rolling_len_days"),
            rule(F.col("tz").isNotNull() & ~zones.is_valid_zone(F.col("tz")), "zone:tz"),
        ],
    )
    log_rules = _row_rules(
        lg,
        _nulls(lg, ["id", "habit_id", "occurred_at", "quantity", "created_at"])
        + [rule(F.col("quantity") < 0, "range:quantity")],
    )
    session_rules = _row_rules(
        s,
        _nulls(s, ["id", "user_id", "session_token", "expires_at", "created_at", "updated_at"])
        + [rule(F.length("session_token") > TEXT_MAX, "length:session_token")],
    )
    user_ids = u.select(F.col("id").alias("_p")).where(F.col("_p").isNotNull()).distinct()
    habit_ids = h.select(F.col("id").alias("_p")).where(F.col("_p").isNotNull()).distinct()

    def fk(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
        child = df.where(F.col(column).isNotNull())
        missing = child.join(parents, child[column] == parents["_p"], "left_anti")
        return missing.select(_first_key(df).alias("row_key"), F.lit(f"fk:{column}").alias("rule"))

    parts = {
        "app_user": [
            user_rules,
            _unique_rule(u, F.col("id").cast("string"), "unique:id"),
            _unique_rule(u, F.col("username"), "unique:username"),
            _unique_rule(u, F.lower("email"), "unique:email"),
        ],
        "habit": [habit_rules, fk(h, "user_id", user_ids), _unique_rule(h, F.col("id").cast("string"), "unique:id")],
        "habit_log": [log_rules, fk(lg, "habit_id", habit_ids), _unique_rule(lg, F.col("id").cast("string"), "unique:id")],
        "user_sessions": [
            session_rules,
            fk(s, "user_id", user_ids),
            _unique_rule(s, F.col("id"), "unique:id"),
            _unique_rule(s, F.col("session_token"), "unique:session_token"),
        ],
    }
    out = None
    for table_name, frames in parts.items():
        for frame in frames:
            part = frame.select(F.lit(table_name).alias("table_name"), "row_key", "rule")
            out = part if out is None else out.unionByName(part)
    return out.distinct()
