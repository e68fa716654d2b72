"""Versions of tables, so that a job continues from the tables that another one wrote.

Jobs never write to the tables they read.  A version folder records which
folders hold the newest rows of each table, and can be given to any job as its
table folder.  A table may consist of several folders, so appended rows need no
copy of the rest.

Each publication is one small file of rows (number, table, paths); the highest
number counts.  The file appears whole, so tables that changed together are
seen together.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

VERSIONS = "table_versions"
SCHEMA = "number long, name string, paths array<string>"


def _published(spark: SparkSession, root: str) -> list:
    try:
        return spark.read.schema(SCHEMA).parquet(os.path.join(root, VERSIONS)).collect()
    except AnalysisException:
        return []


def newest_versions(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """The folders of each table that was published to ``root``; none for a folder of plain tables."""
    return {row["name"]: list(row["paths"]) for row in sorted(_published(spark, root))}


def publish(spark: SparkSession, root: str, tables: dict[str, list[str]]) -> None:
    """Make ``tables`` the newest versions in ``root``, all at once; the others stay.  One job at a time may publish there."""
    number = max((row["number"] for row in _published(spark, root)), default=0) + 1
    rows = [(number, name, paths) for name, paths in tables.items()]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(root, VERSIONS))
