"""Shared machinery for applying a log of commands to a table snapshot.

A write job turns ``(snapshot, commands)`` into ``(next snapshot, rejects)``.
Commands are judged as if applied one by one in ``seq`` (arrival) order, but
the work is set-based: per-key folds use ``max_by``/``min_by`` aggregates, and
admission under contention runs in rounds of joins and aggregates rather than
a loop over rows.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopspark.session import checkpoint_dir, materialize, scratch_path
from shopspark.sources.requests import PAYLOAD
from shopspark.sources.tables import ShopTables


@dataclass
class Applied:
    """The result of applying commands: the next table and the rejects."""
    table: DataFrame
    rejects: DataFrame
    extra: dict[str, DataFrame] = field(default_factory=dict)


def first_reason(*checks: tuple[Column, str]) -> Column:
    """The reason of the first check that holds, else NULL.

    A check whose condition is NULL does not hold.
    """
    return F.coalesce(*[F.when(cond, F.lit(reason)) for cond, reason in checks])


def rejects_of(cmds: DataFrame, reason: str = "reason") -> DataFrame:
    return (cmds.filter(F.col(reason).isNotNull())
            .select("seq", F.col(reason).alias("reason")))


def accepted(cmds: DataFrame, reason: str = "reason") -> DataFrame:
    return cmds.filter(F.col(reason).isNull())


def unauthenticated() -> tuple[Column, str]:
    return F.col("actor_id").isNull(), "unauthenticated"


def not_admin() -> tuple[Column, str]:
    return F.coalesce(F.col("actor_role") != "admin", F.lit(True)), "forbidden"


def malformed() -> tuple[Column, str]:
    """The body is missing or not a JSON object."""
    return F.col(PAYLOAD).isNull(), "malformed"


def with_known_user(cmds: DataFrame, t: ShopTables) -> DataFrame:
    """``cmds`` with ``_uid``: actor_id where it names a user, else NULL.

    A users table may say in ``known_from`` which request signed a user up;
    earlier requests don't know that user yet.
    """
    since = F.col("known_from") if "known_from" in t.users.columns else F.lit(-1)
    users = t.users.groupBy(F.col("id").alias("_uid")).agg(F.min(since).alias("_known_from"))
    return (cmds.join(users, (F.col("actor_id") == F.col("_uid")) & (F.col("seq") > F.col("_known_from")), "left")
            .drop("_known_from"))


def running_totals_before(df: DataFrame, key: str, order: str, values: dict[str, str],
                          bucket_width: int) -> DataFrame:
    """Add, for each ``out: value`` pair, the sum of ``value`` over rows with the
    same ``key`` and a strictly smaller ``order``.

    A plain window partitioned by ``key`` would put a hot key (the best-selling
    book) into one task. Here ``order`` is cut into buckets of ``bucket_width``:
    totals of earlier buckets come from a small per-(key, bucket) aggregate,
    and only the rows of one bucket share a window partition.
    """
    b = F.floor(F.col(order) / F.lit(bucket_width)).cast("long")
    rows = df.withColumn("_bucket", b)
    bucket_totals = rows.groupBy(key, "_bucket").agg(
        *[F.sum(v).alias(f"_bt_{out}") for out, v in values.items()])
    w_buckets = (Window.partitionBy(key).orderBy("_bucket")
                 .rowsBetween(Window.unboundedPreceding, -1))
    before_bucket = bucket_totals.select(
        key, "_bucket", *[F.coalesce(F.sum(f"_bt_{out}").over(w_buckets), F.lit(0))
                          .alias(f"_bb_{out}") for out in values])
    w_inside = (Window.partitionBy(key, "_bucket").orderBy(F.col(order))
                .rangeBetween(Window.unboundedPreceding, -1))
    inside = rows
    for out, v in values.items():
        inside = inside.withColumn(f"_in_{out}", F.coalesce(F.sum(v).over(w_inside), F.lit(0)))
    joined = inside.join(before_bucket, [key, "_bucket"], "left")
    for out in values:
        joined = joined.withColumn(out, F.col(f"_in_{out}") + F.coalesce(f"_bb_{out}", F.lit(0)))
    return joined.drop("_bucket", *[f"_in_{o}" for o in values], *[f"_bb_{o}" for o in values])


def running_total_before(df: DataFrame, key: str, order: str, value: str,
                         out: str, bucket_width: int) -> DataFrame:
    """``running_totals_before`` for a single value column."""
    return running_totals_before(df, key, order, {out: value}, bucket_width)


def latest_before(rows: DataFrame, events: DataFrame, key: str, order: str, values: list[str],
                  bucket_width: int = 1 << 20) -> DataFrame:
    """``rows`` with the last non-null of each of ``values`` among earlier ``events`` of the same ``key``.

    An as-of join: events count for rows with a strictly greater ``order``. As in
    ``running_totals_before``, a hot key is cut into buckets of ``order``, and a
    small aggregate carries the last values from one bucket to the next.
    """
    both = (rows.withColumn("_row", F.lit(True)).unionByName(events.select(key, order, *values), allowMissingColumns=True)
            .withColumn("_bucket", F.floor(F.col(order) / F.lit(bucket_width)).cast("long")))
    last = both.groupBy(key, "_bucket").agg(
        *[F.max(F.when(F.col(v).isNotNull(), F.struct(order, F.col(v).alias("v")))).alias(v) for v in values])
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(key, "_bucket", *[F.last(v, ignorenulls=True).over(earlier)["v"].alias(f"_carried_{v}") for v in values])
    inside = Window.partitionBy(key, "_bucket").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    return (both.withColumns({v: F.last(v, ignorenulls=True).over(inside) for v in values})
            .filter("_row").join(carried, [key, "_bucket"], "left")
            .withColumns({v: F.coalesce(v, f"_carried_{v}") for v in values})
            .drop("_row", "_bucket", *[f"_carried_{v}" for v in values]))


# Rounds the most recent admission needed (for monitoring and tests).
last_rounds = 0


class RoundLimitExceeded(RuntimeError):
    """Serial admission did not settle within the allowed number of rounds."""


def admit_serially(spark: SparkSession, claims: DataFrame, capacity: DataFrame,
                   max_rounds: int = 10_000, bucket_width: int = 1 << 20) -> DataFrame:
    """Decide commands one by one in ``seq`` order against limited capacity.

    ``claims`` has ``(seq, line, item, demand)``: command ``seq`` needs
    ``demand`` units of ``item`` on its line ``line``. ``capacity`` has
    ``(item, capacity)``; an item without a row has no capacity limit.
    A command is accepted when every line's demand fits the item's capacity
    minus the demand of earlier *accepted* commands; a rejected command takes
    nothing. Lines of one command are each checked against the same remaining
    capacity.

    Returns ``(seq, accepted)`` for every command in ``claims``.

    The rounds: a pending command is rejected when some line cannot fit even
    against earlier accepted demand, and accepted when all lines fit even
    against earlier accepted-or-pending demand. The earliest pending command
    is always settled, so the loop ends with the serial result; in practice a
    few rounds settle everything. Items whose total demand fits their capacity
    are never contested and take no part. Each round reads and writes only the lines
    of items that still have a pending one, so rounds shrink, and a verdict is
    written once. The written rounds keep the lineage short and size estimates
    real, and a lost executor recomputes at most one round.
    """
    checkpoint_dir(spark)
    lines = (claims.join(capacity, "item", "left")
             .select("seq", "line", "item", F.col("demand").cast("long").alias("demand"),
                     F.col("capacity").cast("long").alias("capacity")))
    # Items whose whole demand fits are never the reason for a reject.
    totals = lines.groupBy("item").agg(F.sum("demand").alias("_total"))
    lines = (lines.join(totals, "item")
             .withColumn("contested", F.col("capacity").isNotNull() & (F.col("_total") > F.col("capacity")))
             .drop("_total").transform(materialize))
    live = lines.filter("contested").drop("contested").withColumn("status", F.lit("pending"))
    free = lines.groupBy("seq").agg(F.bool_or("contested").alias("contested")).filter("NOT contested")
    verdicts = scratch_path(spark, "verdicts")
    free.select("seq", F.lit(True).alias("accepted")).write.parquet(os.path.join(verdicts, "round=0"))

    global last_rounds
    for rounds in range(max_rounds):
        last_rounds = rounds
        if live.filter("status = 'pending'").isEmpty():
            break
        sums = running_totals_before(
            live.withColumn("acc", F.when(F.col("status") == "accepted", F.col("demand")).otherwise(F.lit(0))),
            "item", "seq", {"acc_before": "acc", "live_before": "demand"}, bucket_width)
        per_command = (sums.filter("status = 'pending'").groupBy("seq").agg(
            F.bool_or(F.col("demand") > F.col("capacity") - F.col("acc_before")).alias("fails"),
            F.bool_and(F.col("demand") <= F.col("capacity") - F.col("live_before")).alias("fits")))
        judged = (live.join(per_command, "seq", "left")
                  .withColumn("settled", (F.col("status") == "pending") & (F.col("fails") | F.col("fits")))
                  .withColumn("status", F.when(F.col("status") != "pending", F.col("status"))
                              .when(F.col("fails"), F.lit("rejected")).when(F.col("fits"), F.lit("accepted"))
                              .otherwise(F.lit("pending")))
                  .drop("fails", "fits").transform(materialize))
        (judged.filter("settled").groupBy("seq").agg(F.first("status").alias("status"))
         .select("seq", (F.col("status") == "accepted").alias("accepted"))
         .write.parquet(os.path.join(verdicts, f"round={rounds + 1}")))
        open_items = judged.filter("status = 'pending'").select("item").distinct()
        live = judged.filter("status <> 'rejected'").drop("settled").join(open_items, "item", "left_semi")
    else:
        raise RoundLimitExceeded(f"admission not settled after {max_rounds} rounds")

    return spark.read.schema("seq long, accepted boolean").parquet(verdicts)
