"""Streaming jobs: restarts from the checkpoint, and agreement with batch twins."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from shopspark.sources.tables import ShopTables
from shopspark.streaming import  order_status, trending, views
from tests.conftest import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def split_log(spark, medium):
    """The request log cut into four files, for multi-batch runs."""
    import pyarrow.compute as pc

    folder = tempfile.mkdtemp(prefix="shopspark-log-")
    log = pq.read_table(os.path.join(medium, "api_requests.parquet"))
    seq = log.column("seq").to_pylist()
    cuts = sorted(seq)
    edges = [cuts[len(cuts) * i // 4] for i in range(1, 4)]
    lows = [None] + edges
    highs = edges + [None]
    for i, (lo, hi) in enumerate(zip(lows, highs)):
        mask = pc.and_(pc.greater_equal(log["seq"], lo) if lo is not None else pc.is_valid(log["seq"]),
                       pc.less(log["seq"], hi) if hi is not None else pc.is_valid(log["seq"]))
        pq.write_table(log.filter(mask), os.path.join(folder, f"api_requests-{i}.parquet"))
    return folder


def test_view_ingest_restarts_without_loss_or_repeat(spark, medium, split_log):
    t = ShopTables.open(spark, medium)
    base = tempfile.mkdtemp(prefix="shopspark-views-")
    # First run sees two files, the second run resumes and sees all four.
    first = os.path.join(tempfile.mkdtemp(prefix="shopspark-part-"), "log")
    os.makedirs(first)
    for name in sorted(os.listdir(split_log))[:2]:
        os.link(os.path.join(split_log, name), os.path.join(first, name))
    views.ingest_views(t, first, base, max_files_per_trigger=1)
    for name in sorted(os.listdir(split_log))[2:]:
        os.link(os.path.join(split_log, name), os.path.join(first, name))
    got = views.ingest_views(t, first, base, max_files_per_trigger=1)
    expected = views.view_rows(t.api_requests, t, views.base_view_id(t))
    assert_same_rows(spark_rows(got), spark_rows(expected))


def test_status_changes_stream_equals_batch(spark, medium, split_log):
    t = ShopTables.open(spark, medium)
    base = tempfile.mkdtemp(prefix="shopspark-status-")
    got = order_status.order_status_changes(t, split_log, base, max_files_per_trigger=1)
    assert_same_rows(spark_rows(got), spark_rows(order_status.status_changes(t)))
    again = order_status.order_status_changes(t, split_log, base, max_files_per_trigger=1)
    assert again.count() == got.count()


def deliver(source: str, folder: str, order: list[int]):
    """Put the parts of a split log into ``folder`` in another order; yield after each."""
    names = sorted(os.listdir(source))
    for i in order:
        os.link(os.path.join(source, names[i]), os.path.join(folder, names[i]))
        yield names[i]


def test_status_changes_of_late_files_agree_with_the_orders(spark, medium, split_log, tmp_path):
    t, log = ShopTables.open(spark, medium), str(tmp_path / "log")
    os.makedirs(log)
    for _ in deliver(split_log, log, [2, 0, 3, 1]):
        got = order_status.order_status_changes(t, log, str(tmp_path / "job"))
    assert_same_rows(spark_rows(got), spark_rows(order_status.status_changes(t)))
    last = {r.order_id: r.new_status for r in sorted(got.collect(), key=lambda r: r.seq)}
    orders = {r.id: r.status for r in spark.read.parquet(str(tmp_path / "job/book_orders/version=3")).collect()}
    assert last and all(orders[order] == status for order, status in last.items())


def test_every_change_is_announced_once(spark, medium, split_log, tmp_path):
    t, log = ShopTables.open(spark, medium), str(tmp_path / "log")
    os.makedirs(log)
    for _ in deliver(split_log, log, [0, 1, 2, 3]):
        got = order_status.run_notification_outbox(spark, log, str(tmp_path / "job"), t)
    expected = order_status.notification_outbox(t, order_status.status_changes(t))
    assert_same_rows(spark_rows(got), spark_rows(expected))
    message = max((r.message for r in got.collect()), key=len).split("\n")
    assert message[0].startswith("Статус заказа №") and message[-1] == order_status.DEFAULT_FOOTER


def test_streams_read_tables_of_part_files(spark, medium, tmp_path):
    """A log stored as a folder of part files gives the same rows as one file."""
    folder = str(tmp_path)
    for table in ("api_requests", "view_history"):
        (spark.read.parquet(os.path.join(medium, f"{table}.parquet")).repartition(3)
         .write.parquet(os.path.join(folder, f"{table}.parquet")))
    t = ShopTables.open(spark, medium)
    appended = views.ingest_views(t, folder, str(tmp_path / "views"))
    assert_same_rows(spark_rows(appended), spark_rows(views.view_rows(t.api_requests, t, views.base_view_id(t))))
    sent = order_status.run_notification_outbox(spark, folder, str(tmp_path / "outbox"), t)
    assert_same_rows(spark_rows(sent), spark_rows(order_status.notification_outbox(t, order_status.status_changes(t))))
    changes = order_status.order_status_changes(t, folder, str(tmp_path / "changes"))
    assert_same_rows(spark_rows(changes), spark_rows(order_status.status_changes(t)))
    ranked = trending.trending_books(t, folder, str(tmp_path / "trending"))
    assert_same_rows(spark_rows(ranked), spark_rows(trending.run_trending_books(spark, medium)))
    assert appended.count() and sent.count() and changes.count() and ranked.count()


def test_a_log_without_entries_sends_and_appends_nothing(spark, medium, tmp_path):
    t = ShopTables.open(spark, medium)
    t.api_requests.limit(0).write.parquet(str(tmp_path / "log/api_requests.parquet"))
    (tmp_path / "none").mkdir()
    for n, folder in enumerate((str(tmp_path / "log"), str(tmp_path / "none"))):
        assert views.ingest_views(t, folder, str(tmp_path / f"views-{n}")).count() == 0
        assert order_status.run_notification_outbox(spark, folder, str(tmp_path / f"outbox-{n}"), t).count() == 0
        assert order_status.order_status_changes(t, folder, str(tmp_path / f"changes-{n}")).count() == 0
