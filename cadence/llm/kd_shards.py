"""Shards of near equal size whose documents resemble each other, by a k-d tree over metadata.

The tree starts with all documents and splits every node at a weighted quantile
of the dimension in which the node is widest, until each leaf is one shard.
Quantiles are found exactly, for all nodes of a level at once: sums of weights
by bin narrow the range that holds the cut, until one key is left in it.  Only
these sums, at most ``BINS`` per shard, reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.blocks import stored

BINS = 2048
# Slots within a shard are numbered in pieces of about this many rows.
SLOT_ROWS = 20_000
# A position along a dimension takes the leading bits of a key; hashed bits below order equal positions.
POSITION_BITS, TIE_BITS = 30, 32


def _by_node(values: dict[int, object]) -> Column:
    """The value of a row's node; null for other nodes."""
    return F.element_at(F.create_map(*(F.lit(x) for pair in values.items() for x in pair)), F.col("node"))


def _cuts(rows: DataFrame, goals: dict[int, float]) -> dict[int, int]:
    """For each node the key under which its weights sum to the goal, as near as whole rows allow."""
    span = 1 << (POSITION_BITS + TIE_BITS)
    low, below, cuts, goals = dict.fromkeys(goals, 0), dict.fromkeys(goals, 0), {}, dict(goals)
    while goals:
        span = max(1, span // BINS)
        offset = F.col("key") - _by_node({n: low[n] for n in goals})
        bins = rows.withColumn("bin", F.shiftright(offset, span.bit_length() - 1))
        bins = bins.where(F.col("bin").between(0, BINS - 1)).groupBy("node", "bin")
        sums = sorted(tuple(r) for r in bins.agg(F.sum("weight"), F.count("*")).collect())
        for node in list(goals):
            mine = [r[1:] for r in sums if r[0] == node]
            for k, weight, count in mine:
                if below[node] + weight >= goals[node] or k == mine[-1][0]:
                    break
                below[node] += weight
            low[node] += k * span
            if count == 1 or span == 1:
                nearer = goals[node] - below[node] > below[node] + weight - goals[node]
                cuts[node] = low[node] + span * nearer
                del goals[node]
    return cuts


def _position(value: Column, low: float, high: float) -> Column:
    """A number's place between two others, with ``POSITION_BITS`` bits; null comes first."""
    top = (1 << POSITION_BITS) - 1
    return F.coalesce(F.floor((value - low) / max(high - low, 1e-9) * top), F.lit(0)).cast("long")


def kd_shards(docs: DataFrame, weight: Column, dimensions: dict[str, Column], shards: int, *keep: Column) -> DataFrame:
    """``keep`` for each row of ``docs``, with its weight, ``shard`` from 0 and ``slot``, gapless from 0 in each shard.

    ``dimensions`` are numeric or string columns of metadata; strings are
    placed by a hash.  Shards have equal sums of ``weight``, up to a row at
    each split.  Equal rows are ordered by a random number fixed per row, so a
    value that fills the table is split like any other.  Nulls are placed
    first.  An empty table gives no rows.
    """
    names = [f"axis_{k}" for k in range(len(dimensions))]
    kinds = dict(docs.select(*(c.alias(n) for n, c in zip(names, dimensions.values()))).dtypes)
    axes = [
        (F.crc32(c.cast("string")) if kinds[n] == "string" else c).cast("double").alias(n)
        for n, c in zip(names, dimensions.values())
    ]
    rows = docs.select(F.struct(*keep).alias("keep"), weight.cast("long").alias("weight"), *axes)
    rows = stored(rows.withColumn("tie", F.floor(F.rand(17) * (1 << TIE_BITS)).cast("long")), "shard-rows")
    ends = rows.agg(F.count("*").alias("n"), *(f(n).alias(f"{f.__name__}_{n}") for n in names for f in (F.min, F.max))).first()
    places = [_position(F.col(n), ends[f"min_{n}"] or 0.0, ends[f"max_{n}"] or 0.0).alias(n) for n in names]
    rows = rows.select("keep", "weight", "tie", *places, F.lit(0).alias("node"))

    parts = {0: shards}  # first shard of each node, and how many it will be split into
    while max(parts.values()) > 1 and ends["n"]:
        widths = [(F.max(n) - F.min(n)).alias(n) for n in names]
        nodes = {r["node"]: r for r in rows.groupBy("node").agg(F.sum("weight").alias("weight"), *widths).collect()}
        open_nodes = {n: parts[n] for n in nodes if parts[n] > 1}
        widest = {n: max(range(len(names)), key=lambda k: nodes[n][names[k]]) for n in open_nodes}
        axis = F.element_at(F.array(*names), _by_node({n: k + 1 for n, k in widest.items()}))
        keyed = rows.withColumn("key", axis * (1 << TIE_BITS) + F.col("tie"))
        cuts = _cuts(keyed.where("key is not null"), {n: nodes[n]["weight"] * (k // 2) / k for n, k in open_nodes.items()})
        beyond = F.coalesce(F.col("key") >= _by_node(cuts), F.lit(False))
        moved = F.when(beyond, F.col("node") + _by_node({n: k // 2 for n, k in open_nodes.items()})).otherwise(F.col("node"))
        rows = stored(keyed.withColumn("node", moved).drop("key"), "shard-rows")
        parts = {n: k for n, k in parts.items() if n not in open_nodes}
        parts |= {n: k // 2 for n, k in open_nodes.items()} | {n + k // 2: k - k // 2 for n, k in open_nodes.items()}

    pieces = ends["n"] // (SLOT_ROWS * shards) + 1
    rows = rows.withColumn("piece", F.pmod("tie", F.lit(pieces)))
    before = F.sum("n").over(Window.partitionBy("node").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1))
    starts = rows.groupBy("node", "piece").agg(F.count("*").alias("n")).select("node", "piece", F.coalesce(before, F.lit(0)).alias("start"))
    number = F.row_number().over(Window.partitionBy("node", "piece").orderBy("tie"))
    rows = rows.withColumn("number", number).join(starts, ["node", "piece"])
    return rows.select("keep.*", "weight", F.col("node").alias("shard"), (F.col("start") + F.col("number") - 1).alias("slot"))
