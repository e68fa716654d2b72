"""Writing tables as new snapshots.

Spark cannot update or delete rows of plain Parquet tables, so every
mutation derives a complete new snapshot and writes it to a fresh folder;
the folder being read is never overwritten.  Written tables are read back
with their schema, which also cuts the lineage of later steps.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.session import new_output_dir
from cadence.sources.tables import MONTH, Tables


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, sort_within: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at the new folder ``path`` and read it back."""
    out = df
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(path) if not partition_by else spark.read.parquet(path)


def write_by_month(logs: DataFrame, path: str, files_per_month: int = 1) -> None:
    """Write logs in one folder for each UTC month, sorted by habit and time.

    Logs are range-partitioned on ``(month, habit_id, occurred_at)`` before
    the write, so a busy month is split across tasks, each task writes few
    month folders, and every file holds a sorted run for range scans.
    """
    order = [MONTH, "habit_id", "occurred_at"]
    parts = int(logs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * max(1, files_per_month)
    dated = logs.withColumn(MONTH, F.date_format("occurred_at", "yyyy-MM"))
    dated.repartitionByRange(parts, *order).sortWithinPartitions(*order).write.mode("errorifexists").partitionBy(MONTH).parquet(path)


class Snapshot:
    """A fresh output folder of one job run, holding named tables."""

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        self.spark = spark
        self.root = root or new_output_dir(spark, job)

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def table_path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def write_logs(self, tables: Tables, logs: DataFrame) -> None:
        """Write a new log table in the layout of the one that ``tables`` has."""
        if MONTH in tables.logs_by_month.columns:
            write_by_month(logs, self.table_path("habit_log"))
        else:
            self.write("habit_log", logs)

    def write(self, name: str, df: DataFrame, **kwargs) -> DataFrame:
        return write_table(df, self.table_path(name), **kwargs)
