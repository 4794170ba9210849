"""JSON-lines export of nested documents with explicit nulls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopspark.session import scratch_path

# ISO 8601 with microseconds and the zone offset ('Z' for UTC).
ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def export_json(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON lines into the new folder ``path``.

    Every column is present as a key (NULL written as null), nested arrays
    stay nested, decimals are written as numbers with their scale, and
    timestamps as ISO 8601 with zone. The folder must not exist yet.
    """
    (df.write.mode("errorifexists")
     .option("ignoreNullFields", "false")
     .option("timestampFormat", ISO_TIMESTAMP)
     .json(path))


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON lines written by ``export_json`` back with the given types."""
    return (spark.read.schema(schema).option("timestampFormat", ISO_TIMESTAMP)
            .option("mode", "FAILFAST").json(path))


def export_order_documents(spark: SparkSession, documents: DataFrame,
                           output: str | None = None) -> DataFrame:
    """Write order documents and return them read back from the files."""
    folder = output or scratch_path(spark, "order_documents")
    export_json(documents, folder)
    return read_json(spark, folder, documents.schema)


def run_export_order_documents(spark, location, output=None):
    from shopspark.operators.orders import orders_full
    from shopspark.sources.tables import ShopTables
    return export_order_documents(spark, orders_full(ShopTables.open(spark, location)), output)
