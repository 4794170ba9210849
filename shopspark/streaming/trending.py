"""Each day's most viewed books, from product views that arrive as a stream.

The stream only lands the views, each file once whatever restarts happen. Days
are counted from the landed table, so a copy counts once and a late view counts
on its own day however far apart they arrive, without state that grows or
expires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspark.functions.ranking import position_within
from shopspark.session import scratch_path
from shopspark.sources.tables import ShopTables
from shopspark.streaming.common import job_folders, run_to_end, table_stream

LANDED = "id bigint, book_id bigint, day date"


def most_viewed(t: ShopTables, landed: DataFrame, k: int) -> DataFrame:
    """The ``k`` known books with most views per day, ties by id; rows equal in id are one view."""
    views = (landed.dropDuplicates(["id"]).groupBy("day", "book_id").agg(F.count(F.lit(1)).alias("views"))
             .join(t.books.select(F.col("id").alias("book_id")), "book_id", "left_semi"))
    top = position_within(views, ["day"], [F.col("views").desc(), F.col("book_id").asc()]).filter(F.col("position") <= k)
    return (top.join(t.books.select(F.col("id").alias("book_id"), "title"), "book_id")
            .select("day", "position", "book_id", "title", "views"))


def trending_books(t: ShopTables, view_folder: str, base: str, k: int = 20,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Land all views that ``view_folder`` holds by now and rank the books of every day.

    ``base`` keeps the landed views and the checkpoint; a later call with the same
    ``base`` reads only new files.
    """
    out, checkpoint = job_folders(base)
    views = table_stream(t.spark, view_folder, "view_history", "view_history*.parquet", max_files_per_trigger)
    run_to_end(views.select("id", "book_id", F.to_date("viewed_at").alias("day"))
               .writeStream.format("parquet").option("path", out), checkpoint)
    return most_viewed(t, t.spark.read.schema(LANDED).parquet(out), k)


def run_trending_books(spark, location, base=None, k=20):
    t = ShopTables.open(spark, location)
    return trending_books(t, location, base or scratch_path(spark, "trending_books"), k)
