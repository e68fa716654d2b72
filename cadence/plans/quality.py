"""Data-quality jobs: defaults, constraint checks, key checks, payload parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import payloads, quality
from cadence.session import configure
from cadence.sources import schemas
from cadence.sources.snapshots import Snapshot
from cadence.sources.tables import Tables, load_tables as count_tables


def _tables(spark: SparkSession, root: str) -> Tables:
    configure(spark)
    return Tables(spark, root)


def load_tables(spark: SparkSession, root: str) -> DataFrame:
    """Row and declared column counts of the four stored tables, read with their schemas."""
    configure(spark)
    return count_tables(spark, root)


def apply_defaults(spark: SparkSession, root: str) -> DataFrame:
    """New habit rows of the change set with the schema's defaults filled in."""
    t = _tables(spark, root)
    creates = quality.distinct_changes(t.habit_change).where(F.col("action") == "create")
    return quality.with_defaults(creates).select("change_id", "user_id", *quality.SETTINGS)


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Every schema rule broken by incoming create and update rows."""
    return quality.check_constraints(_tables(spark, root).habit_change)


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Sign-up requests whose username or email clashes."""
    t = _tables(spark, root)
    return quality.check_unique(t.signup, t.app_user)


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Orphan references across stored tables and raw inputs, with row counts."""
    return quality.check_foreign_keys(_tables(spark, root))


def validate_tables(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Every rule broken in the stored snapshot; accepted and quarantined rows written."""
    t = _tables(spark, root)
    snapshot = Snapshot(spark, "validate_tables", output)
    found = snapshot.write("violations", quality.table_violations(t))
    for name in schemas.STORED_TABLES:
        df = t[name]
        key = F.col(df.columns[0]).cast("string")
        bad = found.where(F.col("table_name") == name).select(F.col("row_key").alias("_k")).distinct()
        keyed = df.withColumn("_k", key)
        snapshot.write(name, keyed.where(F.col("_k").isNotNull()).join(bad, "_k", "left_anti").drop("_k"))
        rules = found.where(F.col("table_name") == name).groupBy(F.col("row_key").alias("_k")).agg(
            F.array_sort(F.collect_set("rule")).alias("rules")
        )
        quarantined = keyed.join(rules, "_k", "inner").unionByName(
            keyed.where(F.col("_k").isNull()).withColumn("rules", F.array(F.lit(f"null:{df.columns[0]}"))),
        )
        snapshot.write(f"{name}_quarantine", quarantined.drop("_k"))
    return found


def validate_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Log-entry bodies parsed the way the form reader does, with every field error."""
    t = _tables(spark, root)
    return payloads.form_reader(t.log_submission.dropDuplicates(["payload_id"]))
