"""Sinks: where a write job's next snapshot, rejects and side tables go.

Every run writes into a folder of its own (named by the caller, or a fresh
one beside the session's checkpoints), never over an input. The returned
next table is read back from what was written, which also cuts the lineage
of multi-stage jobs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shopspark.operators.changes import Applied
from shopspark.session import scratch_path


def write_applied(spark: SparkSession, job: str, table_name: str, applied: Applied,
                  output: str | None = None) -> DataFrame:
    """Write the next table, the rejects and any side tables; return the next table."""
    folder = output or scratch_path(spark, job)
    applied.table.write.mode("errorifexists").parquet(os.path.join(folder, table_name))
    applied.rejects.write.mode("errorifexists").parquet(os.path.join(folder, "rejects"))
    for name, df in applied.extra.items():
        df.write.mode("errorifexists").parquet(os.path.join(folder, name))
    return spark.read.parquet(os.path.join(folder, table_name))
