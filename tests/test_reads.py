"""Reads compared with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from shopspark.operators import (
     orders, reviews, views,
)
from tests.conftest import duck_rows


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_viewer_estimates_stay_within_bounds(spark, data_root, scale):
    location = f"{data_root}/{scale}"
    exact = dict(duck_rows(location, """
        SELECT book_id, COUNT(DISTINCT user_id) FROM view_history
        WHERE book_id IN (SELECT id FROM books) GROUP BY book_id""").keys())
    approx = {r.book_id: r.viewers for r in views.run_book_viewers_approx(spark, location).collect()}
    exact = {int(b[1]): float(n[1]) for b, n in exact.items()}
    assert set(approx) == set(exact)
    errors = [abs(approx[b] - n) / n for b, n in exact.items()]
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert max(errors) <= 0.15
