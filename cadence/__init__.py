"""Cadence: habit and goal tracking analytics on Spark.

Given users, habits (goals with an aggregate kind, a target and a period
rule) and timestamped activity logs, Cadence computes time-zone-aware,
gap-filled period rollups, dashboard series, feeds and reports for every
user in one job, and runs the surrounding data work -- validated batch and
streaming ingestion, change sets, cascading deletes, JSON export and
import, session handling and access-log processing -- on the DataFrame and
Structured Streaming APIs.

Layout:

* ``cadence.sources``   -- typed table scans, snapshot writers, JSON documents
* ``cadence.functions`` -- reusable column expressions (zones, time, text)
* ``cadence.operators`` -- DataFrame-to-DataFrame building blocks
* ``cadence.plans``     -- runnable jobs: read a table folder, compute, write
* ``cadence.streaming`` -- Structured Streaming versions of the ingest jobs
"""

__all__ = ["session"]
