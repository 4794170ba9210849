"""Load a dirty export under the constraints that a relational store enforces.

Tables are loaded parents first. A row is refused when it breaks a row rule,
names a parent that was not kept, or repeats a unique value of a kept row. Which
of several rows keeps a value is decided as if they were inserted one by one.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopspark.functions.ranking import global_position, position_within
from shopspark.operators.changes import admit_serially
from shopspark.operators.integrity import AUDITED_TABLES, FOREIGN_KEYS, UNIQUE_KEYS, row_key, row_rules
from shopspark.session import materialize, scratch_path
from shopspark.sources.tables import ShopTables

# References that become NULL, where others refuse the row: (table, column).
NULLED = (("books", "genre_id"),)


def insert_order(table: str, df: DataFrame) -> list[Column]:
    """The order in which the rows of a table are inserted; all columns settle ties."""
    first = {"users": ["created_at", "id"], "book_tags": ["book_id", "tag_id"]}.get(table, ["id"])
    return [F.col(c).asc() for c in first + [c for c in df.columns if c not in first]]


def _breaks_row_rule(table: str) -> Column:
    rules = F.array_compact(F.array(*row_rules(table), F.lit(None).cast("string")))
    return F.exists(rules, lambda rule: ~rule.startswith("warn:"))


def refuse_repeats(table: str, rows: DataFrame) -> DataFrame:
    """Set ``reason`` to 'duplicate' on rows that repeat a unique value of an earlier kept row.

    With one unique key the first row of each value stays. With several, a row
    refused for one value leaves its others free, so rows that share a value are
    admitted one by one; all others stay without being ordered.
    """
    keys = [cols for name, cols in UNIQUE_KEYS if name == table]
    columns = [c for c in rows.columns if c != "reason"]
    order = insert_order(table, rows.select(*columns))
    duplicate = F.lit("duplicate")
    good, bad = rows.filter("reason IS NULL"), rows.filter("reason IS NOT NULL")
    if len(keys) == 1:
        first = position_within(good, list(keys[0]), order, "_copy")
        judged = first.withColumn("reason", F.when(F.col("_copy") > 1, duplicate))
        return judged.select(*columns, "reason").unionByName(bad)

    # A unique value with a NULL part is never a repeat.
    value = lambda n, cols: F.concat(F.lit(f"{n}:"), *[p for c in cols for p in (F.col(c).cast("string"), F.lit("|"))])
    held = F.array_compact(F.array(*[value(n, cols) for n, cols in enumerate(keys)]))
    good = materialize(good.withColumn("_row", F.monotonically_increasing_id()).withColumn("_held", held), f"load_{table}")
    values = good.select("_row", F.explode("_held").alias("item"))
    shared = values.groupBy("item").agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1")
    contested = values.join(shared, "item", "left_semi").select("_row").distinct()
    queue = global_position(good.join(contested, "_row", "left_semi"), order, "seq")
    claims = materialize(queue.select("seq", "_row", F.posexplode("_held").alias("line", "item")), f"claims_{table}")
    verdicts = admit_serially(rows.sparkSession, claims.select("seq", "line", "item", F.lit(1).alias("demand")),
                              claims.select("item").distinct().withColumn("capacity", F.lit(1)))
    refused = (claims.select("seq", "_row").distinct().join(verdicts.filter("NOT accepted"), "seq")
               .select("_row", F.lit(True).alias("_refused")))
    judged = good.join(refused, "_row", "left").withColumn("reason", F.when(F.col("_refused"), duplicate))
    return judged.select(*columns, "reason").unionByName(bad)


def load_table(table: str, rows: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with ``reason`` (NULL for kept rows) and ``nulled`` (a missing parent was cleared)."""
    columns = rows.columns
    missing, nulled = F.lit(False), F.lit(False)
    for n, (child, column, parent) in enumerate(FOREIGN_KEYS):
        if child != table:
            continue
        # Few values name no parent, so they are found first and the rows need not move to meet all parents.
        named = rows.select(F.col(column).alias(f"_lost{n}")).dropna().distinct()
        orphans = materialize(named.join(parents[parent], F.col(f"_lost{n}") == F.col("id"), "left_anti"), f"orphans_{table}")
        rows = rows.join(orphans, F.col(column) == F.col(f"_lost{n}"), "left")
        lost = F.col(f"_lost{n}").isNotNull()
        if (table, column) in NULLED:
            nulled = nulled | lost
        else:
            missing = missing | lost
    rows = rows.select(*columns, nulled.alias("nulled"),
                       F.when(_breaks_row_rule(table), "row").when(missing, "reference").alias("reason"))
    return refuse_repeats(table, rows)


def clean_load(t: ShopTables, folder: str) -> DataFrame:
    """Write the clean tables to ``folder/clean`` and the refused rows, in full and with
    their reason, to ``folder/refused``; return ``(table, key, reason)`` of every refused
    row and of every kept row that lost a reference ('nulled').

    Loading ``folder/clean`` again refuses nothing.
    """
    clean, report = {}, []
    for table in AUDITED_TABLES:
        columns = t.table(table).columns
        judged = materialize(load_table(table, t.table(table), clean), f"judged_{table}")
        kept = judged.filter("reason IS NULL")
        for _, column in [pair for pair in NULLED if pair[0] == table]:
            kept = kept.withColumn(column, F.when(~F.col("nulled"), F.col(column)))
        path = os.path.join(folder, "clean", f"{table}.parquet")
        kept.select(*columns).write.parquet(path)
        clean[table] = t.spark.read.parquet(path)
        judged.filter("reason IS NOT NULL").select(*columns, "reason").write.parquet(os.path.join(folder, "refused", table))
        reason = F.coalesce("reason", F.lit("nulled"))
        report.append(judged.filter("reason IS NOT NULL OR nulled")
                      .select(F.lit(table).alias("table"), row_key(table).alias("key"), reason.alias("reason")))
    return reduce(DataFrame.unionByName, report)


def run_clean_load(spark, location, output=None):
    return clean_load(ShopTables.open(spark, location), output or scratch_path(spark, "clean_load"))
