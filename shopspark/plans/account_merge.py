"""Merge accounts that belong to one person, with all that hangs on them.

Accounts that share a login, email, phone or chat are linked; a value that
many accounts share links each of them to one, not every pair. The account
that was created first in each group is kept.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspark.functions.text import trim_ws
from shopspark.operators.components import connected_components
from shopspark.session import materialize, scratch_path
from shopspark.sources.tables import ShopTables


def shared_values(users: DataFrame) -> DataFrame:
    """``(kind, value, id)``: what identifies a person, in the form in which it is compared."""
    forms = {"login": F.lower(trim_ws("login")), "email": F.lower(trim_ws("email")),
             "phone": F.regexp_replace("phone", "[^0-9]", ""), "chat": F.col("telegram_chat_id").cast("string")}
    return reduce(DataFrame.unionByName, [users.select(F.lit(kind).alias("kind"), form.alias("value"), "id")
                                          for kind, form in forms.items()]).filter("value <> ''")


def account_groups(users: DataFrame) -> DataFrame:
    """``(user_id, account_id, accounts)``: the account that each one merges into, and its group's size."""
    values = shared_values(users)
    first = values.groupBy("kind", "value").agg(F.min("id").alias("b"), F.max("id").alias("last")).filter("b <> last").drop("last")
    roots = connected_components(values.join(first, ["kind", "value"]).select(F.col("id").alias("a"), "b"))
    members = (users.select("id", "created_at").join(roots.withColumnRenamed("node", "id"), "id", "left")
               .withColumn("root", F.coalesce("root", "id")))
    kept = members.groupBy("root").agg(F.min_by("id", F.struct("created_at", "id")).alias("account_id"), F.count("*").alias("accounts"))
    return members.join(kept, "root").select(F.col("id").alias("user_id"), "account_id", "accounts")


def moved(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` under the kept accounts; ids that name no account stay."""
    merged = groups.filter("user_id <> account_id").select("user_id", "account_id")
    return (rows.join(merged, "user_id", "left").withColumn("user_id", F.coalesce("account_id", "user_id"))
            .select(*rows.columns))


def one_per_book(rows: DataFrame, newest: str) -> DataFrame:
    """The newest row of every account and book, as the person left it last."""
    kept = rows.groupBy("user_id", "book_id").agg(F.max_by(F.struct(*rows.columns), F.struct(newest, "id")).alias("row"))
    return kept.select("row.*")


def merge_accounts(t: ShopTables, folder: str) -> DataFrame:
    """Write users, book_orders, reviews, cart and view_history with merged accounts into ``folder``; return the groups.

    Of several cart lines or reviews of one book, the newest stays.
    """
    groups = materialize(account_groups(t.users), "account_groups")
    tables = {
        "users": t.users.join(groups.filter("user_id = account_id").select(F.col("user_id").alias("id")), "id", "left_semi"),
        "book_orders": moved(t.book_orders, groups),
        "reviews": one_per_book(moved(t.reviews, groups), "created_at"),
        "cart": one_per_book(moved(t.cart, groups), "added_at"),
        "view_history": moved(t.view_history, groups),
    }
    for name, table in tables.items():
        table.write.parquet(os.path.join(folder, name))
    return groups


def run_merge_accounts(spark, location, output=None):
    return merge_accounts(ShopTables.open(spark, location), output or scratch_path(spark, "merged_accounts"))
