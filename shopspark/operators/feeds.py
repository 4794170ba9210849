"""Publishable product rows for the storefront and feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspark.functions.numbers import money_text
from shopspark.operators.catalog import book_details
from shopspark.sources.tables import ShopTables

BADGE_NEW = "Новинка"
BADGE_POPULAR = "Популярное"
FULL_STAR = "★"
NO_RATING = "—"
# Product specification labels, in display order, and the columns they show.
SPEC_LABELS = (
    ("Жанр", "genre"),
    ("Количество страниц", "pages"),
    ("Вес, г", "weight_g"),
    ("Размер", "dimensions"),
    ("ISBN", "isbn"),
    ("Год издания", "year_published"),
)


def product_feed(t: ShopTables) -> DataFrame:
    """One publishable row per active book with Russian texts and specs."""
    d = book_details(t, is_admin=False)
    badge = (F.when(F.col("tag_new"), F.lit(BADGE_NEW))
             .when(F.col("tag_popular"), F.lit(BADGE_POPULAR)))
    old_price = F.when(F.col("old_price") != 0, F.col("old_price"))
    whole = F.round(F.col("avg_rating"), 0).cast("int")
    stars = F.repeat(F.lit(FULL_STAR), F.greatest(F.lit(1), F.least(F.lit(5), whole)))
    rating_text = F.when(F.col("avg_rating") == 0, F.lit(NO_RATING)).otherwise(
        F.col("avg_rating").cast("string"))
    specs = F.filter(
        F.array(*[F.struct(F.lit(label).alias("label"), F.col(col).cast("string").alias("value"))
                  for label, col in SPEC_LABELS]),
        lambda s: s["value"].isNotNull() & (s["value"] != ""))
    return d.select(F.col("id").alias("book_id"), badge.alias("badge"),
                    money_text(F.col("price")).alias("price_text"),
                    money_text(old_price).alias("old_price_text"),
                    (F.col("stock") > 0).alias("in_stock"), stars.alias("stars"),
                    rating_text.alias("rating_text"), specs.alias("specs"))


def run_product_feed(spark, location):
    return product_feed(ShopTables.open(spark, location))
