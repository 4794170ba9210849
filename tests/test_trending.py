"""Daily rankings of a stream of views: copies, late rows, restarts."""

from __future__ import annotations

import datetime as dt

from shopspark import schemas
from shopspark.sources.tables import ShopTables
from shopspark.streaming.trending import trending_books


def test_copies_late_views_and_restarts(spark, tmp_path):
    books = spark.createDataFrame([(1, "One"), (2, "Two"), (3, "Three")], "id bigint, title string")
    t = ShopTables(spark, frames={"books": books})
    folder, base = str(tmp_path / "views"), str(tmp_path / "job")

    def arrive(name: str, rows: list[tuple]) -> None:
        made = [(i, "u", book, dt.datetime(2025, 6, day, 23, 59, tzinfo=dt.timezone.utc)) for i, book, day in rows]
        spark.createDataFrame(made, schemas.VIEW_HISTORY).toPandas().to_parquet(
            tmp_path / "views" / f"view_history-{name}.parquet", coerce_timestamps="us")

    def ranked() -> list[tuple]:
        rows = trending_books(t, folder, base, k=2, max_files_per_trigger=1).collect()
        return sorted((r.day.day, r.position, r.book_id, r.title, r.views) for r in rows)

    (tmp_path / "views").mkdir()
    assert ranked() == []
    arrive("a", [(1, 1, 20), (2, 1, 20), (3, 2, 20), (4, 3, 20), (5, 9, 20)])
    first = [(20, 1, 1, "One", 2), (20, 2, 2, "Two", 1)]
    assert ranked() == first == ranked()
    arrive("b", [(6, 3, 28)])
    arrive("c", [(1, 1, 20), (7, 3, 20), (8, 3, 20), (9, 2, 1)])
    assert ranked() == [(1, 1, 2, "Two", 1), (20, 1, 3, "Three", 3), (20, 2, 1, "One", 2), (28, 1, 3, "Three", 1)]
