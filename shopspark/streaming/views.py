"""Ingest logged product views into the view history as a stream.

Each ``POST /api/history`` by a known user naming a known book (inactive
books included) appends one view row; repeats append again. Users and books
are static sides of stream-static semi joins. The file sink with its
checkpoint makes the append exactly-once across restarts, and the output is
partitioned by view date so later reads prune by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspark.session import scratch_path
from shopspark.sources import requests as R
from shopspark.sources.tables import ShopTables
from shopspark.streaming.common import job_folders, request_stream, run_to_end

ROUTE = "POST /api/history"
APPENDED = "id long, user_id string, book_id long, viewed_at timestamp, view_date date"


def view_rows(requests: DataFrame, t: ShopTables, base_id: int) -> DataFrame:
    """View rows for logged view requests (batch or streaming ``requests``).

    Ids are ``base_id + seq + 1``: fresh above the stored ids, stable across
    restarts because they depend only on the request.
    """
    cmds = (R.parse_requests(R.of_routes(requests, ROUTE).filter(F.col("method") == "POST"))
            .filter((F.col("route") == ROUTE) & F.col(R.PAYLOAD).isNotNull())
            .select("seq", "ts", F.col("actor_id").alias("user_id"),
                    R.as_long("book_id").alias("book_id")))
    users = t.users.select(F.col("id").alias("user_id"))
    books = t.books.select(F.col("id").alias("book_id"))
    return (cmds.join(users, "user_id", "left_semi").join(books, "book_id", "left_semi")
            .select((F.lit(base_id) + F.col("seq") + 1).cast("long").alias("id"), "user_id",
                    "book_id", F.col("ts").alias("viewed_at"), F.to_date("ts").alias("view_date")))


def base_view_id(t: ShopTables) -> int:
    return t.view_history.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]


def ingest_views(t: ShopTables, log_folder: str, base: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the ingestion stream to the end of the log; return the appended rows."""
    spark = t.spark
    out, ckpt = job_folders(base)
    rows = view_rows(request_stream(spark, log_folder, max_files_per_trigger=max_files_per_trigger),
                     t, base_view_id(t))
    run_to_end(rows.writeStream.format("parquet").partitionBy("view_date").option("path", out), ckpt)
    return spark.read.schema(APPENDED).parquet(out)


def run_ingest_views(spark, location, base=None):
    t = ShopTables.open(spark, location)
    return ingest_views(t, location, base or scratch_path(spark, "ingest_views"))
