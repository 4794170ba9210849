"""Session set-up shared by jobs, tests and command-line runs."""

from __future__ import annotations

import functools
import os
import re
import tempfile
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# Shop timestamps are instants in UTC; dates and texts are written in UTC.
SHOP_TIME_ZONE = "UTC"

# Rows in memory take about this many times their size in Parquet files.
ROWS_TO_FILE_SIZE = 8

# Jobs of very many joins send at most this much to the driver for each, in bytes.
BROADCAST_LIMIT = 1 << 20


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings every shop job relies on.

    The time zone decides calendar dates (promo expiry, view dates, receipt
    dates); adaptive execution lets Spark coalesce small shuffles, split skewed
    partitions (the best-selling book) and switch joins to broadcast only when
    the runtime size of a side is known to be small. Files are judged by the size
    of their rows in memory: jobs of many joins would else send the driver many
    tables that are small only on disk.
    """
    spark.conf.set("spark.sql.session.timeZone", SHOP_TIME_ZONE)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.sources.fileCompressionFactor", str(ROWS_TO_FILE_SIZE))
    # Request bodies may repeat a key; as in JSON.parse, the last one wins.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "shopspark") -> SparkSession:
    """A local session for tests and small runs (no web UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def with_small_broadcasts(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run ``job(spark, ...)`` with no table above ``BROADCAST_LIMIT`` broadcast.

    A broadcast table passes through the driver. Each is small, but a job with
    hundreds of joins would send it hundreds of them, larger ones as the shop grows.
    ``job`` must return a table that is written already. A lower limit stays.
    """
    @functools.wraps(job)
    def run(spark: SparkSession, *args, **kwargs) -> DataFrame:
        name = "spark.sql.autoBroadcastJoinThreshold"
        before = spark.conf.get(name)
        limit = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
        spark.conf.set(name, str(min(limit, BROADCAST_LIMIT)))
        try:
            return job(spark, *args, **kwargs)
        finally:
            spark.conf.set(name, before)
    return run


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    A cluster names it in ``spark.checkpoint.dir``; without that setting a
    cluster job stops here, because executors could not see each other's
    files. Only a local session gets a fresh folder of its own.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="shopspark-ckpt-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder path beside the checkpoints for a job's written tables."""
    base = re.sub("^file:/+", "/", checkpoint_dir(spark))
    return os.path.join(base, f"{name}-{os.urandom(6).hex()}")


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet beside the checkpoints and read it back.

    Like ``checkpoint()`` this cuts the lineage (a lost executor recomputes
    nothing before this point), but the result is a file scan with its real
    size, so the optimizer keeps sensible size estimates for later joins.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster's file system (any scheme)."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def matches_any(spark: SparkSession, pattern: str) -> bool:
    """Whether a file or folder matches the glob ``pattern``."""
    fs, hpath = _fs_path(spark, pattern)
    return len(fs.globStatus(hpath) or []) > 0


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is missing)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]
