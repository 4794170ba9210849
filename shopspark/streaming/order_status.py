"""Order status changes from admin patches, and the chat notifications.

Batch twin: per order, a window in ``seq`` order carries the last non-empty
status, note and tracking number forward from the stored order.

Stream: ``applyInPandasWithState`` keeps each order's patches in ``seq`` order,
seeded from the stored order through a stream-static join, so a micro-batch only
touches the orders it names. A patch that arrives late takes its place among the
others, and every change that comes out differently is written again with a
higher revision. So the changes end the same whatever order the files come in.
"""

from __future__ import annotations

import json
import os

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from shopspark.functions.labels import order_status_label
from shopspark.operators.orders import PATCH_FIELDS, order_patch_commands, patch_orders
from shopspark.session import scratch_path
from shopspark.sources.tables import ShopTables
from shopspark.streaming.common import (
    job_folders, request_log, request_stream, run_to_end, write_version,
)

CHANGE_COLUMNS = ("seq", "order_id", "old_status", "new_status", "tracking_number",
                  "delivery_note", "ts")
CHANGE_SCHEMA = ("seq long, order_id long, old_status string, new_status string, "
                 "tracking_number string, delivery_note string, ts timestamp")
# A later revision replaces what an earlier one said of the same seq; new_status is NULL where no change is left.
# is_new marks the first time that a patch counts as a change.
REVISED_SCHEMA = f"{CHANGE_SCHEMA}, revision long, is_new boolean"
STATE_SCHEMA = "history string"
OUTBOX_SCHEMA = "seq long, order_id long, chat_id long, message string"
# Closing line of every notification.
DEFAULT_FOOTER = "Подробности доступны в личном кабинете."


def accepted_patches(t: ShopTables) -> DataFrame:
    cmds = order_patch_commands(t)
    return cmds.filter(F.col("reason").isNull()).select("seq", "ts", "order_id", *PATCH_FIELDS)


def status_changes(t: ShopTables, patches: DataFrame | None = None) -> DataFrame:
    """Batch twin: one row per accepted patch that really changes the status."""
    patches = accepted_patches(t) if patches is None else patches
    seed = t.book_orders.select(F.col("id").alias("order_id"), F.col("status").alias("_s0"),
                                F.col("tracking_number").alias("_t0"),
                                F.col("delivery_note").alias("_n0"))
    w = (Window.partitionBy("order_id").orderBy("seq")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    w_prev = (Window.partitionBy("order_id").orderBy("seq")
              .rowsBetween(Window.unboundedPreceding, -1))
    joined = patches.join(seed, "order_id")
    after = lambda c, s0: F.coalesce(F.last(c, ignorenulls=True).over(w), F.col(s0))
    before = F.coalesce(F.last("status", ignorenulls=True).over(w_prev), F.col("_s0"))
    return (joined.select("seq", "order_id", "status", "ts", before.alias("old_status"),
                          after("tracking_number", "_t0").alias("tracking_number"),
                          after("delivery_note", "_n0").alias("delivery_note"))
            .filter(F.col("status").isNotNull() & (F.col("status") != F.col("old_status")))
            .select("seq", "order_id", "old_status", F.col("status").alias("new_status"),
                    "tracking_number", "delivery_note", "ts"))


def _value(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


def _apply_patches(key, batches, state):
    """Replay an order's patches with those that have come in; yield the changes that are new or different."""
    chunks = [pdf for pdf in batches if len(pdf)]
    if not chunks:
        return
    rows = list(pd.concat(chunks).itertuples(index=False))
    seed = [_value(v) for v in (rows[0].seed_status, rows[0].seed_tracking, rows[0].seed_note)]
    order = json.loads(state.get[0]) if state.exists else {"seed": seed, "revision": 0, "patches": {}}
    for row in rows:
        patch = [_value(v) for v in (row.status, row.tracking_number, row.delivery_note)]
        order["patches"].setdefault(str(row.seq), {"ts": row.ts.value, "patch": patch, "change": None, "told": False})
    order["revision"] += 1
    (status, tracking, note), out = order["seed"], []
    for seq in sorted(order["patches"], key=int):
        entry = order["patches"][seq]
        new_status, new_tracking, new_note = entry["patch"]
        tracking, note = new_tracking or tracking, new_note or note
        change = [status, new_status, tracking, note] if new_status and new_status != status else None
        status = new_status or status
        if change != entry["change"]:
            out.append((int(seq), key[0], *(change or [None] * 4), pd.Timestamp(entry["ts"]), order["revision"],
                        change is not None and not entry["told"]))
            entry.update(change=change, told=entry["told"] or change is not None)
    state.update((json.dumps(order),))
    yield pd.DataFrame(out, columns=[*CHANGE_COLUMNS, "revision", "is_new"])


def newest(revised: DataFrame) -> DataFrame:
    """The changes as their last revisions state them."""
    last = revised.groupBy("seq").agg(F.max_by(F.struct(*CHANGE_COLUMNS[1:]), "revision").alias("last"))
    return last.select("seq", "last.*").filter("new_status IS NOT NULL")


def change_stream(t: ShopTables, requests: DataFrame) -> DataFrame:
    """Streaming order status changes from a stream of logged requests, with their revisions."""
    cmds = order_patch_commands(t.with_tables(api_requests=requests))
    seed = t.book_orders.select(F.col("id").alias("order_id"), F.col("status").alias("seed_status"),
                                F.col("tracking_number").alias("seed_tracking"),
                                F.col("delivery_note").alias("seed_note"))
    accepted = (cmds.filter(F.col("reason").isNull())
                .select("seq", "ts", "order_id", *PATCH_FIELDS).join(seed, "order_id"))
    return accepted.groupBy("order_id").applyInPandasWithState(
        _apply_patches, REVISED_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def order_status_changes(t: ShopTables, log_folder: str, base: str,
                         max_files_per_trigger: int | None = None,
                         pattern: str = "api_requests*.parquet") -> DataFrame:
    """Run the change stream to the end of the log; write changes and next orders.

    Each run adds a version of the orders table below ``book_orders``, with all
    patches that the log folder holds by then.
    """
    spark = t.spark
    out, ckpt = job_folders(base)
    changes = change_stream(t, request_stream(spark, log_folder, pattern, max_files_per_trigger))
    run_to_end(changes.writeStream.format("parquet").option("path", out), ckpt)
    logged = t.with_tables(api_requests=request_log(spark, log_folder, pattern))
    write_version(patch_orders(logged).table, os.path.join(base, "book_orders"))
    return newest(spark.read.schema(REVISED_SCHEMA).parquet(out))


def notification_outbox(t: ShopTables, changes: DataFrame,
                        footer: str = DEFAULT_FOOTER) -> DataFrame:
    """One chat message per change whose buyer has a linked chat."""
    orders = t.book_orders.select(F.col("id").alias("order_id"), "user_id", "total_amount")
    chats = (t.users.filter(F.col("telegram_chat_id").isNotNull())
             .select(F.col("id").alias("user_id"), F.col("telegram_chat_id").alias("chat_id")))
    present = lambda c: F.when(F.coalesce(F.col(c), F.lit("")) != "", F.col(c))
    message = F.concat_ws(
        "\n",
        F.concat(F.lit("Статус заказа №"), F.col("order_id").cast("string"), F.lit(" изменился")),
        F.concat(F.lit("Новый статус: "), order_status_label(F.col("new_status"))),
        F.concat(F.lit("Сумма: "), F.col("total_amount").cast("decimal(20,2)").cast("string"),
                 F.lit(" ₽")),
        F.concat(F.lit("Трек-номер: "), present("tracking_number")),
        F.concat(F.lit("Комментарий: "), present("delivery_note")),
        F.lit(footer))
    return (changes.join(orders, "order_id").join(chats, "user_id")
            .select("seq", "order_id", "chat_id", message.alias("message")))


def run_order_status_changes(spark, location, base=None):
    t = ShopTables.open(spark, location)
    return order_status_changes(t, location, base or scratch_path(spark, "order_status_changes"))


def run_notification_outbox(spark, location, base=None, shop: ShopTables | None = None):
    """Stream changes into the outbox table: each change is sent once, as it was when first known.

    ``location`` holds the log, and the other tables unless ``shop`` has them.
    """
    t = shop or ShopTables.open(spark, location)
    base = base or scratch_path(spark, "notification_outbox")
    out, ckpt = job_folders(base)
    changes = change_stream(t, request_stream(spark, location)).filter("is_new")
    run_to_end(notification_outbox(t, changes).writeStream.format("parquet").option("path", out),
               ckpt)
    return spark.read.schema(OUTBOX_SCHEMA).parquet(out)
