"""Typed scans of the stored tables and raw inputs.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads use the declared schema, so column pruning and filter pushdown reach
the Parquet scan, and a missing or mistyped column fails the job at once.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.sources import schemas
from cadence.sources.versions import newest_versions


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it as another type."""


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def _compatible(declared: T.DataType, stored: T.DataType) -> bool:
    if declared == stored:
        return True
    # Instants may be stored with or without the UTC adjustment flag.
    if isinstance(declared, T.TimestampType) and isinstance(stored, T.TimestampNTZType):
        return True
    if isinstance(declared, T.DecimalType) and isinstance(stored, T.DecimalType):
        return stored.scale == declared.scale and stored.precision <= declared.precision
    if isinstance(declared, T.LongType) and isinstance(stored, T.IntegerType):
        return True
    return False


def check_schema(name: str, declared: T.StructType, stored: T.StructType) -> None:
    """Fail when ``stored`` lacks a declared column or types it incompatibly."""
    found = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif not _compatible(field.dataType, found[field.name]):
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def conform(df: DataFrame, name: str, schema: T.StructType | None = None, keep: Sequence[Column] = ()) -> DataFrame:
    """Check ``df`` against table ``name``'s declared schema and select it typed.

    Fails on a missing or incompatibly typed column; widens compatible types
    (an int id to bigint, a narrower decimal) and reinterprets instants
    stored without the UTC flag as UTC.  Nothing else is changed.  The columns
    ``keep`` follow the declared ones.
    """
    declared = schema or schemas.ALL_TABLES[name]
    check_schema(name, declared, df.schema)
    found = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in declared.fields:
        col = F.col(field.name)
        if found[field.name] != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols, *keep)


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` below ``root`` with its declared schema.

    The stored footer schema is checked first (a metadata-only read), then
    the declared columns are selected, so every later projection and filter
    is pushed to the Parquet scan.
    """
    return conform(spark.read.parquet(table_path(root, name)), name, schema)


# The partition column of a log table laid out by UTC month ('yyyy-MM').
MONTH = "month"


class Tables:
    """Lazily read tables of one folder, each scanned once per job.

    The folder holds the tables, or the versions that jobs published there.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}
        self._versions: dict[str, list[str]] | None = None

    def paths(self, name: str) -> list[str]:
        """The folders that hold the newest rows of a table."""
        if self._versions is None:
            self._versions = newest_versions(self.spark, self.root)
        return self._versions.get(name) or [table_path(self.root, name)]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            parts = [conform(self.spark.read.parquet(path), name) for path in self.paths(name)]
            self._cache[name] = functools.reduce(DataFrame.unionByName, parts)
        return self._cache[name]

    @functools.cached_property
    def logs_by_month(self) -> DataFrame:
        """The log table, with the column ``month`` if it is laid out by month; a filter on it skips whole folders."""
        parts = [self.spark.read.parquet(path) for path in self.paths("habit_log")]
        if not all(MONTH in part.columns for part in parts):
            return self.habit_log
        month = F.substring(F.col(MONTH).cast("string"), 1, 7).alias(MONTH)
        return functools.reduce(DataFrame.unionByName, [conform(part, "habit_log", keep=[month]) for part in parts])

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.ALL_TABLES:
            raise AttributeError(name)
        return self[name]


def load_tables(spark: SparkSession, root: str) -> DataFrame:
    """Read the four stored tables with their declared schemas.

    Returns one row per table with its row count (repeated rows included)
    and its number of declared columns.  Counting runs as one job over a
    union of per-table aggregates.
    """
    tables, parts = Tables(spark, root), []
    for name, schema in schemas.STORED_TABLES.items():
        df = tables[name]
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.col("row_count").cast("bigint").alias("row_count"),
                F.lit(len(schema.fields)).cast("int").alias("column_count"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
