"""The nightly refresh and the history of habits."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter
from cadence.plans import mutations
from cadence.sources import schemas
from cadence.sources.tables import table_path
from cadence.sources.versions import newest_versions, publish

AT = dt.datetime(2025, 3, 10, 12, tzinfo=dt.timezone.utc)
DAY = dt.date(1970, 1, 5)
BIG = 2**53 + 3  # an id that a double can't hold


def rows_of(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def write(spark, root, name, rows):
    spark.createDataFrame(rows, schemas.ALL_TABLES[name]).write.parquet(table_path(root, name))


def settings(name="Run", agg="sum", target="2"):
    return (name, None, agg, decimal.Decimal(target), decimal.Decimal(1), "daily", 1, 1, None, DAY, None, True)


def write_tables(spark, root, waiting: bool):
    """A small table folder made up for the test, with or without waiting input."""
    users = [(1, "a@x", "UTC", AT, "ann", "h"), (2, "b@x", "UTC", AT, "ben", "h")]
    habits = [(10, 1, *settings(), AT), (11, BIG, *settings("Old"), AT), (12, 2, *settings("Gone"), AT)]
    logs = [(100, 10, AT, decimal.Decimal(1), None, AT), (101, 12, AT, decimal.Decimal(1), None, AT)]
    blank = (None,) * 12
    body = '{{"habitId": "{}", "qty": 3, "date": "2025-03-11T08:00"}}'
    write(spark, root, "app_user", users)
    write(spark, root, "habit", habits)
    write(spark, root, "habit_log", logs)
    inputs = {
        "signup": [(1, AT, "cat", "c@x", "UTC", "h"), (2, AT, "ann", "d@x", "UTC", "h")],
        # The new user's id is not yet known, so the creates name stored owners.
        "habit_change": [
            (1, AT, "delete", 12, None, *blank),
            (2, AT, "create", None, 1, *settings("New", "count")),
            (3, AT, "update_feed", 10, 1, "Jog", None, None, decimal.Decimal(5), *(None,) * 8),
            (4, AT, "deactivate", 11, BIG + 1, *blank),
        ],
        "log_submission": [
            (1, AT, 1, "application/json", body.format(10)),
            (2, AT, 2, "application/json", body.format(12)),
            # Habit 13 is the next free id; a habit created tonight must not get it.
            (3, AT, 1, "application/json", body.format(13)),
        ],
        "log_change": [(1, AT, "update", 100, 1, 10, AT, decimal.Decimal(7), None), (2, AT, "delete", 102, None, None, None, None, None)],
    }
    for name, rows in inputs.items():
        write(spark, root, name, rows if waiting else [])


def test_newest_publication_counts(spark, scratch):
    assert newest_versions(spark, scratch) == {}
    publish(spark, scratch, {"habit": ["a"], "habit_log": ["b"]})
    publish(spark, scratch, {"habit_log": ["b", "c"]})
    assert newest_versions(spark, scratch) == {"habit": ["a"], "habit_log": ["b", "c"]}


def test_history_is_written(spark, small_root, scratch):
    assert mutations.habit_history(spark, small_root, scratch).count() == spark.read.parquet(table_path(scratch, "habit_history")).count() > 0
