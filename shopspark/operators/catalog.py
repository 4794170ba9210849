"""Catalog reads: badges, ratings, filters, search, listing pages and details.

Every function takes the table bundle and returns a lazy DataFrame. The
dictionaries (genres, tags) have a fixed size and are broadcast; books,
reviews and the tag bridge grow with the shop and are joined by key, leaving
the join strategy to adaptive execution. Per-book aggregates are computed
before they are joined (map-side partial aggregation absorbs the best-seller's
many reviews), so the books table is scanned once per aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopspark.functions.numbers import mean_tenths_half_up
from shopspark.functions.text import contains_like, search_terms
from shopspark.sources.tables import ShopTables

# Tag slugs that drive the two catalog badges.
SLUG_NEW = "new"
SLUG_POPULAR = "popular"

# Sort orders of the catalog listing; any other value sorts like 'new'.
SORT_ORDERS = ("price_asc", "price_desc", "rating", "new")


def tagged_book_flags(t: ShopTables) -> DataFrame:
    """``(book_id, tag_new, tag_popular)`` for books with at least one badge link.

    The bridge is joined to the broadcast tags of the two badge slugs and
    reduced per book; repeated links and links to other tags change nothing.
    """
    badge_tags = F.broadcast(
        t.tags.filter(F.col("slug").isin(SLUG_NEW, SLUG_POPULAR))
        .select(F.col("id").alias("tag_id"), "slug"))
    return (t.book_tags.join(badge_tags, "tag_id")
            .groupBy("book_id")
            .agg(F.bool_or(F.col("slug") == SLUG_NEW).alias("tag_new"),
                 F.bool_or(F.col("slug") == SLUG_POPULAR).alias("tag_popular")))


def _with_flags(books: DataFrame, t: ShopTables, key: str = "id") -> DataFrame:
    flags = tagged_book_flags(t).withColumnRenamed("book_id", key)
    return (books.join(flags, key, "left")
            .withColumn("tag_new", F.coalesce("tag_new", F.lit(False)))
            .withColumn("tag_popular", F.coalesce("tag_popular", F.lit(False))))


def book_tag_flags(t: ShopTables) -> DataFrame:
    """``(book_id, tag_new, tag_popular)`` for every book, never NULL."""
    return _with_flags(t.books.select(F.col("id").alias("book_id")), t, "book_id")


def approved_rating_sums(reviews: DataFrame) -> DataFrame:
    """``(book_id, rating_sum, review_count)`` over approved reviews only."""
    return (reviews.filter(F.col("status") == "approved")
            .groupBy("book_id")
            .agg(F.sum("rating").alias("rating_sum"),
                 F.count(F.lit(1)).alias("review_count")))


def _with_ratings(books: DataFrame, reviews: DataFrame, key: str = "id") -> DataFrame:
    sums = approved_rating_sums(reviews).withColumnRenamed("book_id", key)
    count = F.coalesce(F.col("review_count"), F.lit(0)).cast("long")
    return (books.join(sums, key, "left")
            .withColumn("avg_rating",
                        mean_tenths_half_up(F.coalesce("rating_sum", F.lit(0)), count))
            .withColumn("review_count", count)
            .drop("rating_sum"))


def book_ratings(t: ShopTables) -> DataFrame:
    """Mean approved rating (half up, one decimal) and approved count per book."""
    return (_with_ratings(t.books.select("id"), t.reviews)
            .select(F.col("id").alias("book_id"), "avg_rating", "review_count"))


def _genre_names(t: ShopTables) -> DataFrame:
    return F.broadcast(t.genres.select(F.col("id").alias("genre_id"),
                                       F.col("name").alias("genre")))


def _with_genre(books: DataFrame, t: ShopTables) -> DataFrame:
    return books.join(_genre_names(t), "genre_id", "left")


def search_predicate(search: str | None) -> Column:
    """Every term occurs in the title or the author, ignoring case."""
    cond = F.lit(True)
    for term in search_terms(search):
        cond = cond & (contains_like("title", term) | contains_like("author", term))
    return cond


def catalog_books(t: ShopTables, genre_id: int | None = None, genre: str | None = None,
                  tag: str | None = None, include_inactive: bool = False,
                  search: str | None = None) -> DataFrame:
    """Books passing the catalog filters and search, with genre name and badges."""
    books = t.books
    if not include_inactive:
        books = books.filter(F.col("is_active"))
    if search is not None:
        books = books.filter(search_predicate(search))
    if genre_id is not None:
        books = books.filter(F.col("genre_id") == F.lit(genre_id))
    books = _with_genre(books, t)
    if genre_id is None and genre is not None:
        books = books.filter(F.col("genre") == F.lit(genre))
    books = _with_flags(books, t)
    if tag == SLUG_NEW:
        books = books.filter(F.col("tag_new"))
    elif tag == SLUG_POPULAR:
        books = books.filter(F.col("tag_popular"))
    return books


def catalog_filter(t: ShopTables, genre_id: int | None = None, genre: str | None = None,
                   tag: str | None = None, include_inactive: bool = False) -> DataFrame:
    """Ids of books passing the genre, tag and activity filters."""
    return catalog_books(t, genre_id, genre, tag, include_inactive).select("id")


def catalog_search(t: ShopTables, search: str | None) -> DataFrame:
    """Ids of books, active or not, whose title or author holds every term."""
    return t.books.filter(search_predicate(search)).select("id")


def sort_keys(sort: str) -> list[Column]:
    """Listing order for a sort name; ties go by ascending id."""
    if sort == "price_asc":
        keys = [F.col("price").asc()]
    elif sort == "price_desc":
        keys = [F.col("price").desc()]
    elif sort == "rating":
        keys = [F.col("avg_rating").desc()]
    else:
        keys = [F.col("created_at").desc()]
    return keys + [F.col("id").asc()]


def top_rows(df: DataFrame, keys: list[Column], limit: int, offset: int = 0,
             partition_by: list[str] | None = None) -> DataFrame:
    """Rows ``offset+1 .. offset+limit`` in ``keys`` order, with ``position``.

    Filtering on ``row_number`` lets Spark plan a group limit: each input
    partition keeps only its own best ``offset+limit`` rows before the
    exchange, so only a bounded number of rows per group is shuffled.
    """
    w = Window.orderBy(*keys) if not partition_by else Window.partitionBy(*partition_by).orderBy(*keys)
    rn = F.row_number().over(w)
    ranked = df.withColumn("_rn", rn).filter(F.col("_rn") <= offset + limit)
    if offset:
        ranked = ranked.filter(F.col("_rn") > offset)
    return ranked.withColumn("position", (F.col("_rn") - offset).cast("int")).drop("_rn")


def rated_page(books: DataFrame, t: ShopTables, sort: str, limit: int, offset: int = 0) -> DataFrame:
    """``top_rows`` of ``books`` with their ratings.

    Unless ratings decide the order, only the books on the page are rated.
    """
    if sort == "rating":
        return top_rows(_with_ratings(books, t.reviews), sort_keys(sort), limit, offset)
    page = top_rows(books, sort_keys(sort), limit, offset)
    shown = F.broadcast(page.select(F.col("id").alias("book_id")))  # at most ``limit`` rows
    return _with_ratings(page, t.reviews.join(shown, "book_id", "left_semi"))


CATALOG_PAGE_COLUMNS = ("position", "id", "title", "author", "genre_id", "price", "old_price",
                        "cover_url", "tag_new", "tag_popular", "stock", "genre",
                        "avg_rating", "review_count")


def catalog_page(t: ShopTables, genre_id: int | None = None, genre: str | None = None,
                 tag: str | None = None, include_inactive: bool = False,
                 search: str | None = None, sort: str = "new", limit: int = 20,
                 offset: int = 0) -> DataFrame:
    """The storefront listing: filtered, searched, sorted and paged books.

    Admin listings (``include_inactive``) also carry ``is_active``.
    """
    books = catalog_books(t, genre_id, genre, tag, include_inactive, search)
    page = rated_page(books, t, sort, limit, offset)
    cols = list(CATALOG_PAGE_COLUMNS) + (["is_active"] if include_inactive else [])
    return page.select(*cols)


def catalog_total(t: ShopTables, genre_id: int | None = None, genre: str | None = None,
                  tag: str | None = None, include_inactive: bool = False,
                  search: str | None = None) -> DataFrame:
    """Number of distinct books passing filters and search; reviews play no part."""
    books = catalog_books(t, genre_id, genre, tag, include_inactive, search)
    return books.agg(F.count_distinct("id").alias("total"))


BOOK_COLUMNS = ("id", "title", "author", "genre_id", "publisher_id", "cover_type_id",
                "literature_type_id", "year_published", "pages", "weight_g", "dimensions",
                "price", "old_price", "stock", "isbn", "cover_url", "description",
                "is_active", "created_at", "updated_at")


def book_details(t: ShopTables, is_admin: bool = False) -> DataFrame:
    """Full product record: book columns, genre name, badges and rating."""
    books = t.books if is_admin else t.books.filter(F.col("is_active"))
    out = _with_ratings(_with_flags(_with_genre(books, t), t), t.reviews)
    return out.select(*BOOK_COLUMNS, "genre", "tag_new", "tag_popular",
                      "avg_rating", "review_count")


def books_full(t: ShopTables) -> DataFrame:
    """Denormalized catalog of every book with genre name and rating."""
    out = _with_ratings(_with_genre(t.books, t), t.reviews)
    return out.select("id", "title", "author", "genre", "publisher_id", "cover_type_id",
                      "literature_type_id", "year_published", "pages", "weight_g",
                      "dimensions", "price", "old_price", "stock", "isbn", "cover_url",
                      "description", "is_active", "avg_rating", "review_count")


def home_shelves(t: ShopTables, k: int = 12) -> DataFrame:
    """Newest books tagged new and best-rated books tagged popular, k each."""
    books = _with_flags(t.books.filter(F.col("is_active")), t)
    cols = ["book_id", "title", "price", "avg_rating", "review_count"]
    fresh = rated_page(books.filter(F.col("tag_new")), t, "new", k)
    popular = rated_page(books.filter(F.col("tag_popular")), t, "rating", k)
    shelf = lambda df, name: df.select(F.lit(name).alias("shelf"), "position",
                                       F.col("id").alias("book_id"), *cols[1:])
    return shelf(fresh, "new").unionByName(shelf(popular, "popular"))


def genre_pages(t: ShopTables, k: int = 200) -> DataFrame:
    """First page of every genre: newest active books, at most k, with the count shown."""
    books = (t.books.filter(F.col("is_active") & F.col("genre_id").isNotNull())
             .join(_genre_names(t), "genre_id"))
    page = top_rows(books, sort_keys("new"), k, partition_by=["genre_id"])
    shown = F.count(F.lit(1)).over(Window.partitionBy("genre_id"))
    return page.select("genre_id", "genre", "position", F.col("id").alias("book_id"),
                       "title", "price", shown.alias("shown"))


def dictionary_lists(t: ShopTables) -> DataFrame:
    """Genres by name in code point order (ties by id), with position.

    The genre dictionary has a fixed size, so a single ordered window is fine.
    """
    w = Window.orderBy(F.col("name").asc(), F.col("id").asc())
    return t.genres.select(F.row_number().over(w).cast("int").alias("position"), "id", "name")


# Jobs: each reads the shop tables stored at ``location`` and runs one read.

def run_book_tag_flags(spark, location):
    return book_tag_flags(ShopTables.open(spark, location))


def run_book_ratings(spark, location):
    return book_ratings(ShopTables.open(spark, location))


def run_catalog_filter(spark, location, genre_id=None, genre="Нуар", tag="new",
                       include_inactive=False):
    return catalog_filter(ShopTables.open(spark, location), genre_id, genre, tag,
                          include_inactive)


def run_catalog_search(spark, location, search="  маяк  ТУМАН "):
    return catalog_search(ShopTables.open(spark, location), search)


def run_catalog_page(spark, location, tag="popular", sort="rating", limit=12, offset=0):
    """The home page's popular shelf as a catalog listing (best rated first)."""
    return catalog_page(ShopTables.open(spark, location), tag=tag, sort=sort,
                        limit=limit, offset=offset)


def run_catalog_total(spark, location, tag="popular"):
    return catalog_total(ShopTables.open(spark, location), tag=tag)


def run_book_details(spark, location, is_admin=False):
    return book_details(ShopTables.open(spark, location), is_admin)


def run_books_full(spark, location):
    return books_full(ShopTables.open(spark, location))


def run_home_shelves(spark, location, k=12):
    return home_shelves(ShopTables.open(spark, location), k)


def run_genre_pages(spark, location, k=200):
    return genre_pages(ShopTables.open(spark, location), k)


def run_dictionary_lists(spark, location):
    return dictionary_lists(ShopTables.open(spark, location))


# Reference SQL (DuckDB over the stored tables) stating what some reads return.

BOOK_TAG_FLAGS_SQL = """
SELECT b.id AS book_id,
       COALESCE(bool_or(t.slug = 'new'), false) AS tag_new,
       COALESCE(bool_or(t.slug = 'popular'), false) AS tag_popular
FROM books b
LEFT JOIN book_tags bt ON bt.book_id = b.id
LEFT JOIN tags t ON t.id = bt.tag_id
GROUP BY b.id
"""

BOOK_RATINGS_SQL = """
WITH s AS (
  SELECT book_id, SUM(rating) AS s, COUNT(*) AS n
  FROM reviews WHERE status = 'approved' GROUP BY book_id)
SELECT b.id AS book_id,
       CAST(COALESCE((20 * s.s + s.n) // (2 * s.n), 0) AS DECIMAL(18, 0)) / 10 AS avg_rating,
       COALESCE(s.n, 0) AS review_count
FROM books b LEFT JOIN s ON s.book_id = b.id
"""

CATALOG_FILTER_NOIR_NEW_SQL = """
SELECT b.id FROM books b
JOIN genres g ON g.id = b.genre_id
WHERE b.is_active AND g.name = 'Нуар'
  AND EXISTS (SELECT 1 FROM book_tags bt JOIN tags t ON t.id = bt.tag_id
              WHERE bt.book_id = b.id AND t.slug = 'new')
"""

CATALOG_PAGE_POPULAR_SQL = """
WITH s AS (
  SELECT book_id, SUM(rating) AS s, COUNT(*) AS n
  FROM reviews WHERE status = 'approved' GROUP BY book_id),
f AS (
  SELECT bt.book_id, bool_or(t.slug = 'new') AS tag_new, bool_or(t.slug = 'popular') AS tag_popular
  FROM book_tags bt JOIN tags t ON t.id = bt.tag_id GROUP BY bt.book_id),
r AS (
  SELECT b.id, b.title, b.author, b.genre_id, b.price, b.old_price, b.cover_url,
         COALESCE(f.tag_new, false) AS tag_new, COALESCE(f.tag_popular, false) AS tag_popular,
         b.stock, g.name AS genre,
         CAST(COALESCE((20 * s.s + s.n) // (2 * s.n), 0) AS DECIMAL(18, 0)) / 10 AS avg_rating,
         COALESCE(s.n, 0) AS review_count
  FROM books b LEFT JOIN s ON s.book_id = b.id LEFT JOIN f ON f.book_id = b.id
  LEFT JOIN genres g ON g.id = b.genre_id
  WHERE b.is_active AND COALESCE(f.tag_popular, false))
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY avg_rating DESC, id ASC) AS position, *
  FROM r) WHERE position <= 12
"""

GENRE_PAGES_SQL = """
WITH p AS (
  SELECT b.genre_id, g.name AS genre,
         row_number() OVER (PARTITION BY b.genre_id ORDER BY b.created_at DESC, b.id) AS position,
         b.id AS book_id, b.title, b.price
  FROM books b JOIN genres g ON g.id = b.genre_id WHERE b.is_active)
SELECT *, COUNT(*) OVER (PARTITION BY genre_id) AS shown FROM p WHERE position <= 200
"""

DICTIONARY_LISTS_SQL = """
SELECT row_number() OVER (ORDER BY name COLLATE "binary", id) AS position, id, name FROM genres
"""

BOOKS_FULL_SQL = """
WITH s AS (
  SELECT book_id, SUM(rating) AS s, COUNT(*) AS n
  FROM reviews WHERE status = 'approved' GROUP BY book_id)
SELECT b.id, b.title, b.author, g.name AS genre, b.publisher_id, b.cover_type_id,
       b.literature_type_id, b.year_published, b.pages, b.weight_g, b.dimensions, b.price,
       b.old_price, b.stock, b.isbn, b.cover_url, b.description, b.is_active,
       CAST(COALESCE((20 * s.s + s.n) // (2 * s.n), 0) AS DECIMAL(18, 0)) / 10 AS avg_rating,
       COALESCE(s.n, 0) AS review_count
FROM books b LEFT JOIN s ON s.book_id = b.id LEFT JOIN genres g ON g.id = b.genre_id
"""

CATALOG_TOTAL_POPULAR_SQL = """
SELECT COUNT(DISTINCT b.id) AS total FROM books b
WHERE b.is_active AND EXISTS (
  SELECT 1 FROM book_tags bt JOIN tags t ON t.id = bt.tag_id
  WHERE bt.book_id = b.id AND t.slug = 'popular')
"""

HOME_SHELVES_SQL = """
WITH s AS (
  SELECT book_id, SUM(rating) AS s, COUNT(*) AS n
  FROM reviews WHERE status = 'approved' GROUP BY book_id),
f AS (
  SELECT bt.book_id, bool_or(t.slug = 'new') AS tag_new, bool_or(t.slug = 'popular') AS tag_popular
  FROM book_tags bt JOIN tags t ON t.id = bt.tag_id GROUP BY bt.book_id),
r AS (
  SELECT b.id AS book_id, b.title, b.price, b.created_at,
         CAST(COALESCE((20 * s.s + s.n) // (2 * s.n), 0) AS DECIMAL(18, 0)) / 10 AS avg_rating,
         COALESCE(s.n, 0) AS review_count, COALESCE(f.tag_new, false) AS tag_new,
         COALESCE(f.tag_popular, false) AS tag_popular
  FROM books b LEFT JOIN s ON s.book_id = b.id LEFT JOIN f ON f.book_id = b.id
  WHERE b.is_active)
SELECT * FROM (
  SELECT 'new' AS shelf, row_number() OVER (ORDER BY created_at DESC, book_id) AS position,
         book_id, title, price, avg_rating, review_count FROM r WHERE tag_new
  UNION ALL
  SELECT 'popular', row_number() OVER (ORDER BY avg_rating DESC, book_id),
         book_id, title, price, avg_rating, review_count FROM r WHERE tag_popular)
WHERE position <= 12
"""
