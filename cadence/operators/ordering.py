"""Exact per-group positions without one window task per group.

``row_number()`` over a group puts the whole group in one task.  One habit
may hold a large share of all logs, so positions are computed in two steps:

1. rows are counted per ``(group, slice)``, where the slice is a coarse,
   order-preserving key such as the UTC day of the first sort column;
   a running sum over that small table gives each slice's offset;
2. rows are numbered within ``(group, slice)`` and the offset is added.

Both windows partition by ``(group, slice)`` or run over the pre-aggregated
counts, so a hot group is spread over as many tasks as it has slices.  The
result equals a plain ``row_number()`` over the group, as long as ordering
by ``(slice, order...)`` equals ordering by ``order...``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sliced_position(df: DataFrame, group: list[str], slice_key: Column, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based position of each row within ``group``.

    ``slice_key`` must be monotone in ``order``: ascending slice keys must
    never reverse the order.
    """
    keyed = df.withColumn("_slice", slice_key)
    counts = keyed.groupBy(*group, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w_off), F.lit(0))).drop("_n")
    w_row = Window.partitionBy(*group, "_slice").orderBy(*order)
    numbered = keyed.withColumn("_row", F.row_number().over(w_row))
    return (
        numbered.join(offsets, [*group, "_slice"], "inner")
        .withColumn(name, F.col("_off") + F.col("_row"))
        .drop("_slice", "_off", "_row")
    )


def day_slice(instant: Column) -> Column:
    """The UTC day of an instant as a sortable integer, for ascending orders."""
    return F.datediff(F.to_date(instant), F.lit("1970-01-01"))


def reverse_day_slice(instant: Column) -> Column:
    """The negated UTC day, for descending orders."""
    return -day_slice(instant)
