"""Snapshots of a table over time: schema evolution and bulk appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopspark import schemas


def evolve_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Add every missing column of ``schema`` as NULL, in declared order.

    Columns already present are kept as they are; applying it twice changes
    nothing.
    """
    present = set(df.columns)
    return df.select(*[F.col(f.name) if f.name in present else
                       F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_snapshots(spark: SparkSession, paths: list[str], table: str) -> DataFrame:
    """Read Parquet snapshots of one table written under different schemas.

    Parquet schema merging reconciles the files (old files read NULL in
    columns added later); the result is conformed to the declared schema.
    """
    df = spark.read.option("mergeSchema", "true").parquet(*paths)
    return evolve_schema(df, schemas.TABLES[table])


# Column defaults applied when appended rows lack a column or hold NULL there.
DEFAULTS = {
    "users": {"role": "user", "is_active": True},
    "books": {"stock": 0, "is_active": True},
    "book_orders": {"status": "processing", "discount_amount": 0},
    "cart": {"quantity": 1},
    "reviews": {"status": "pending"},
    "promo_codes": {"used_count": 0, "is_active": True},
}
# Timestamp columns that default to the load time.
TIMESTAMP_DEFAULTS = ("created_at", "updated_at", "added_at", "viewed_at")


def bulk_load(table: str, current: DataFrame, rows: DataFrame, as_of) -> DataFrame:
    """Append ``rows`` to ``current``: fill defaults and assign increasing ids.

    ``rows`` carry a ``seq`` (their arrival order). Tables with numeric ids
    get ``max(id) + seq - min(seq) + 1``: repeatable, in arrival order, with
    no global sort; user ids (UUIDs) are carried by the rows. ``as_of``
    fills timestamp defaults.
    """
    schema = schemas.TABLES[table]
    filled = rows
    for f in schema.fields:
        default = DEFAULTS.get(table, {}).get(f.name)
        if default is not None:
            default = F.lit(default)
        elif f.name in TIMESTAMP_DEFAULTS:
            default = F.lit(as_of).cast("timestamp")
        if default is None:
            continue
        value = F.coalesce(F.col(f.name), default) if f.name in rows.columns else default
        filled = filled.withColumn(f.name, value.cast(f.dataType))
    if schema.fields[0].name == "id" and schema.fields[0].dataType.simpleString() == "bigint":
        bounds = current.agg(F.max("id").alias("_max")).crossJoin(
            rows.agg(F.min("seq").alias("_min")))
        filled = (filled.crossJoin(F.broadcast(bounds))
                  .withColumn("id", (F.coalesce("_max", F.lit(0)) + F.col("seq") - F.col("_min") + 1)
                              .cast("long")))
    appended = evolve_schema(filled, schema)
    return current.unionByName(appended)
