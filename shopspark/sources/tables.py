"""Typed scans of the shop tables.

Every table is read with its declared schema: the file schema is checked
against it (from the Parquet footers, no data is read), extra columns are
pruned, and a missing column or a different type stops the job with an error
that names the table and the column. Scans stay lazy, so later filters and
projections are pushed into the Parquet reader.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopspark import schemas
from shopspark.session import configure


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def conform(df: DataFrame, table: str, schema: StructType | None = None) -> DataFrame:
    """Select exactly the declared columns of ``table``, in declared order."""
    schema = schema or schemas.TABLES[table]
    stored = {f.name: f.dataType for f in df.schema.fields}
    for field in schema.fields:
        if field.name not in stored:
            raise SchemaMismatch(f"table {table}: column {field.name} is missing")
        if stored[field.name] != field.dataType:
            raise SchemaMismatch(
                f"table {table}: column {field.name} has type "
                f"{stored[field.name].simpleString()}, expected "
                f"{field.dataType.simpleString()}")
    return df.select(*[F.col(f.name) for f in schema.fields])


def table_path(location: str, table: str, fmt: str = "parquet") -> str:
    single = os.path.join(location, f"{table}.{fmt}")
    return single


def read_table(spark: SparkSession, location: str, table: str,
               fmt: str = "parquet") -> DataFrame:
    """Read one shop table from ``location`` with its declared schema."""
    df = spark.read.format(fmt).load(table_path(location, table, fmt))
    return conform(df, table)


class ShopTables:
    """The bundle of shop tables a job works on.

    Tables are loaded on first use and cached per bundle as lazy DataFrames,
    so a job that touches three tables scans three. ``with_tables`` swaps in
    other frames (a next snapshot, or small frames built by a test).
    """

    def __init__(self, spark: SparkSession, location: str | None = None,
                 fmt: str = "parquet", frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.location = location
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def open(cls, spark: SparkSession, location: str, fmt: str = "parquet") -> "ShopTables":
        configure(spark)
        return cls(spark, location, fmt)

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "ShopTables":
        configure(spark)
        conformed = {name: conform(df, name) for name, df in frames.items()}
        return cls(spark, None, frames=conformed)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in schemas.TABLES:
                raise KeyError(f"unknown shop table {name}")
            if self.location is None:
                self._frames[name] = self.spark.createDataFrame([], schemas.TABLES[name])
            else:
                self._frames[name] = read_table(self.spark, self.location, name, self.fmt)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        return self.table(name)

    def with_tables(self, **frames: DataFrame) -> "ShopTables":
        merged = dict(self._frames)
        merged.update(frames)
        out = ShopTables(self.spark, self.location, self.fmt, merged)
        return out


def load_tables(t: ShopTables, register: bool = True) -> DataFrame:
    """Load and check all twelve tables; one row per table with its row count.

    Every table is registered as a temporary view under its name, so SQL
    written against the shop model can run next. Counting is one Spark job:
    the twelve global counts are unioned, not collected one by one.
    """
    counts = []
    for name in schemas.TABLES:
        df = t.table(name)
        if register:
            df.createOrReplaceTempView(name)
        counts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


def run_load_tables(spark, location):
    return load_tables(ShopTables.open(spark, location))
