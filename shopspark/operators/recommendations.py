"""Books that each buyer may want next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspark.functions.ranking import global_position, position_within
from shopspark.operators.sales import CANCELLED, pairs_in_one_order
from shopspark.session import materialize
from shopspark.sources.tables import ShopTables


def related_books(held: DataFrame, buyers: DataFrame, related: int) -> DataFrame:
    """``(book_id, other_id, affinity)``: the books most typical of orders with ``book_id``.

    Affinity is the cosine of the two books' orders, so best-sellers, which are
    in many orders anyway, don't crowd out the rest. Only books in ``buyers``
    are named.
    """
    sizes = held.groupBy("book_id").agg(F.count(F.lit(1)).alias("_orders"))
    other = (sizes.join(buyers.select("book_id"), "book_id", "left_semi")
             .select(F.col("book_id").alias("other_id"), F.col("_orders").alias("_other_orders")))
    # The join by book_id comes last, so that the pairs lie ready for their ranking.
    pairs = (pairs_in_one_order(held).join(other, "other_id").join(sizes, "book_id")
             .select("book_id", "other_id", (F.col("orders") / F.sqrt(F.col("_orders") * F.col("_other_orders"))).alias("affinity")))
    ranked = position_within(pairs, ["book_id"], [F.col("affinity").desc(), F.col("other_id").asc()])
    return ranked.filter(F.col("position") <= related).drop("position")


def recommend_books(t: ShopTables, until: str = "2025-07-01", k: int = 10, related: int = 20,
                    personal: float = 0.1) -> DataFrame:
    """The ``k`` best active books for each buyer that they have not bought before ``until``.

    A book's score is the share of all buyers who have it, plus ``personal``
    times the sum of its affinities to those of the buyer's own books that have it
    among their ``related`` nearest. Candidates are the books
    related to what the buyer has, and as many of the most bought books as the
    buyer has books, plus ``k``: so ``k`` remain whatever the buyer owns, and the
    number of candidates follows the number of purchases.
    """
    orders = (t.book_orders.filter((F.col("status") != CANCELLED) & (F.col("created_at") < F.lit(until).cast("timestamp")))
              .select(F.col("id").alias("order_id"), "user_id"))
    lines = materialize(t.order_lines.select("order_id", "book_id").distinct()
                        .join(t.books.select(F.col("id").alias("book_id")), "book_id", "left_semi")
                        .join(orders, "order_id"), "purchases")
    bought = lines.select("user_id", "book_id").distinct()
    owners = bought.groupBy("user_id").agg(F.count(F.lit(1)).alias("_owned"))
    bounds = F.broadcast(owners.agg(F.count(F.lit(1)).alias("_users"), F.max("_owned").alias("_most")))

    buyers = (t.books.filter("is_active").select(F.col("id").alias("book_id"))
              .join(bought.groupBy("book_id").agg(F.count(F.lit(1)).alias("buyers")), "book_id", "left")
              .crossJoin(bounds)
              .select("book_id", "_most", (F.coalesce("buyers", F.lit(0)) / F.col("_users")).alias("share")))
    popular = global_position(buyers, [F.col("share").desc(), F.col("book_id").asc()])
    listed = popular.filter(F.col("position") <= F.col("_most") + k).select("position", "book_id", "share")
    most_bought = (owners.select("user_id", F.explode(F.sequence(F.lit(1), (F.col("_owned") + k).cast("int"))).alias("position"))
                   .join(listed, "position").select("user_id", "book_id", "share", F.lit(0.0).alias("affinity")))

    similar = (related_books(lines.select("order_id", "book_id"), popular, related)
               .join(popular.select(F.col("book_id").alias("other_id"), "share"), "other_id"))
    own = bought.join(similar, "book_id").select("user_id", F.col("other_id").alias("book_id"), "share", "affinity")
    # What a buyer has is dropped by a flag, not a join: so the candidates, the largest table here, move once.
    has = bought.select("user_id", "book_id", F.lit(None).cast("double").alias("share"), F.lit(None).cast("double").alias("affinity"))
    scored = (most_bought.unionByName(own).withColumn("_has", F.lit(False)).unionByName(has.withColumn("_has", F.lit(True)))
              .repartition("user_id").groupBy("user_id", "book_id")
              .agg((F.max("share") + personal * F.sum("affinity")).alias("score"), F.bool_or("_has").alias("_has"))
              .filter("NOT _has"))
    return (position_within(scored, ["user_id"], [F.col("score").desc(), F.col("book_id").asc()])
            .filter(F.col("position") <= k).select("user_id", "position", "book_id", "score"))


def run_recommend_books(spark, location, until="2025-07-01", k=10):
    return recommend_books(ShopTables.open(spark, location), until, k)
