"""Catalog reads against reference SQL and hand-built edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shopspark.operators import catalog
from shopspark.sources.tables import ShopTables
from tests.conftest import assert_same_rows, duck_rows, spark_rows

ORACLE_CASES = [
    (catalog.run_book_tag_flags, catalog.BOOK_TAG_FLAGS_SQL),
    (catalog.run_book_ratings, catalog.BOOK_RATINGS_SQL),
    (catalog.run_catalog_filter, catalog.CATALOG_FILTER_NOIR_NEW_SQL),
    (catalog.run_catalog_page, catalog.CATALOG_PAGE_POPULAR_SQL),
    (catalog.run_genre_pages, catalog.GENRE_PAGES_SQL),
    (catalog.run_dictionary_lists, catalog.DICTIONARY_LISTS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=lambda c: getattr(c, "__name__", "sql"))
def test_matches_reference_sql(spark, medium, job, sql):
    assert_same_rows(spark_rows(job(spark, medium)), duck_rows(medium, sql))


T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _book(spark, rows):
    from shopspark import schemas
    full = []
    for r in rows:
        base = dict(id=None, title="t", author="a", genre_id=None, publisher_id=None,
                    cover_type_id=None, literature_type_id=None, year_published=None,
                    pages=None, weight_g=None, dimensions=None, price=Decimal("1.00"),
                    old_price=None, stock=0, isbn=None, cover_url=None, description=None,
                    is_active=True, created_at=T0, updated_at=T0)
        base.update(r)
        full.append(base)
    return spark.createDataFrame(full, schemas.BOOKS)


def _reviews(spark, rows):
    from shopspark import schemas
    full = [dict(id=i, user_id="u", book_id=b, rating=r, text=None, status=s, created_at=T0)
            for i, (b, r, s) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.REVIEWS)


def test_rating_rounds_half_up_exactly(spark):
    # Book 1: (4+4+4+5)/4 = 4.25 -> 4.3. Book 2: 13/3 = 4.333 -> 4.3.
    # Book 3 has only an 'Approved' review, which does not count.
    # Book 4's rating 0 is counted as stored. Book 9 is not in books.
    books = _book(spark, [dict(id=1), dict(id=2), dict(id=3), dict(id=4)])
    reviews = _reviews(spark, [
        (1, 4, "approved"), (1, 4, "approved"), (1, 4, "approved"), (1, 5, "approved"),
        (2, 4, "approved"), (2, 4, "approved"), (2, 5, "approved"),
        (3, 5, "Approved"), (4, 0, "approved"), (9, 5, "approved")])
    t = ShopTables.from_frames(spark, books=books, reviews=reviews)
    got = {r.book_id: (r.avg_rating, r.review_count) for r in catalog.book_ratings(t).collect()}
    assert got == {1: (Decimal("4.3"), 4), 2: (Decimal("4.3"), 3),
                   3: (Decimal("0.0"), 0), 4: (Decimal("0.0"), 1)}


def test_rating_just_below_half_rounds_down(spark):
    # 399 fours and one five: mean 4.0025 -> 4.0; 3 fours and one six: 4.5 -> 4.5.
    ratings = [(1, 4, "approved")] * 399 + [(1, 5, "approved")]
    ratings += [(2, 4, "approved")] * 3 + [(2, 6, "approved")]
    books = _book(spark, [dict(id=1), dict(id=2)])
    t = ShopTables.from_frames(spark, books=books, reviews=_reviews(spark, ratings))
    got = {r.book_id: r.avg_rating for r in catalog.book_ratings(t).collect()}
    assert got == {1: Decimal("4.0"), 2: Decimal("4.5")}


def test_search_terms_wildcards_and_case(spark):
    books = _book(spark, [
        dict(id=1, title="Маяк в тумане", author="Иван"),
        dict(id=2, title="МАЯК", author="Туманов"),
        dict(id=3, title="Маяк", author="Ёжиков"),
        dict(id=4, title="100% правда", author="x_y"),
        dict(id=5, title="1000 правда", author="xzy"),
        dict(id=6, title="Ёлка", author="b"),
    ])
    t = ShopTables.from_frames(spark, books=books)
    ids = lambda s: sorted(r.id for r in catalog.catalog_search(t, s).collect())
    assert ids("  маяк  ТУМАН ") == [1, 2]
    assert ids("маяк ежиков") == []
    assert ids("ёЛКА") == [6]
    assert ids("100\\%") == [4]
    assert ids("100%") == [4, 5]
    assert ids("x\\_y") == [4]
    assert ids("x_y") == [4, 5]
    assert ids("   ") == [1, 2, 3, 4, 5, 6]
    assert ids(None) == [1, 2, 3, 4, 5, 6]
    assert ids("правда\\") == [4, 5]
    # only the first eight terms are used
    assert ids("маяк a b c d e f g тумане") == []
    assert ids("м а я к м а я к zzz") == [1, 2, 3]


def test_catalog_page_paging_and_ties(spark):
    books = _book(spark, [dict(id=i, price=Decimal(p)) for i, p in
                          [(1, "5.00"), (2, "3.00"), (3, "3.00"), (4, "9.00"), (5, "1.00")]])
    t = ShopTables.from_frames(spark, books=books)
    page = catalog.catalog_page(t, sort="price_asc", limit=2, offset=1).collect()
    assert [(r.position, r.id) for r in page] == [(1, 2), (2, 3)]
    page = catalog.catalog_page(t, sort="price_desc", limit=10).collect()
    assert [r.id for r in sorted(page, key=lambda r: r.position)] == [4, 1, 2, 3, 5]
