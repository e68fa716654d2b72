"""Differences between two states of the tables, and between a log and its habit's others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Changes are written parents first, then deletes children first, so that no foreign key fails on the way.
TABLE_ORDER = ["app_user", "habit", "habit_log"]


def table_changes(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Inserts, updates and deletes, by id, that turn ``before`` into ``after``.

    ``row`` holds the new row of an insert or update; ``step`` is the position
    among the tables' changes at which it can be applied.
    """
    columns = [c for c in before.columns if c != "id"]
    old = before.select("id", F.struct(*columns).alias("old"))
    new = after.select("id", F.struct(*columns).alias("new"), F.struct(*before.columns).alias("row"))
    joined = old.join(new, "id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    action = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    changed = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]))
    place = TABLE_ORDER.index(name)
    return joined.select(
        F.lit(name).alias("table_name"),
        "id",
        action.alias("action"),
        F.when(F.col("old").isNotNull() & F.col("new").isNotNull(), changed).alias("changed_columns"),
        F.when(F.col("new").isNull(), 2 * len(TABLE_ORDER) - place).otherwise(place + 1).alias("step"),
        "row",
    )


def suspect_quantities(habit_log: DataFrame, factor: int) -> DataFrame:
    """Logs whose quantity is over ``factor`` times the median of their habit's, with that median; none where it is 0.

    Logs are first counted by habit and quantity, so the median of a habit with
    very many logs is found among its different quantities.
    """
    counts = habit_log.where("quantity is not null").groupBy("habit_id", "quantity").agg(F.count("*").alias("n"))
    habit = Window.partitionBy("habit_id")
    counts = counts.select("*", F.sum("n").over(habit.orderBy("quantity")).alias("upto"), F.sum("n").over(habit).alias("total"))
    middle = F.when(2 * F.col("upto") >= F.col("total"), F.col("quantity")), F.when(2 * F.col("upto") > F.col("total"), F.col("quantity"))
    medians = counts.groupBy(F.col("habit_id").alias("_habit")).agg(((F.min(middle[0]) + F.min(middle[1])) / 2).cast("decimal(13,3)").alias("median_quantity"))
    joined = habit_log.join(medians, F.col("habit_id").eqNullSafe(F.col("_habit"))).drop("_habit")
    return joined.where((F.col("median_quantity") > 0) & (F.col("quantity") > factor * F.col("median_quantity")))
