"""Book edits and purchases in arrival order, against a model that handles one request at a time."""

from __future__ import annotations

import json
import random
from decimal import Decimal

import pytest
from shopspark.operators.changes import latest_before

BOOKS = [(1, True, 5, "10.00"), (2, False, 3, "1.00"), (3, True, 0, "2.50")]


@pytest.mark.parametrize("width", [1, 7, 1 << 20])
def test_latest_before_takes_the_last_earlier_value(spark, width):
    rng = random.Random(6)
    events = [(rng.choice("ab"), 2 * i, rng.choice([None, i]), rng.choice([None, -i])) for i in range(60)]
    rows = [(key, 2 * i + 1) for i in range(-1, 60) for key in "abc"]
    expected = {(key, at): tuple(next((e[k] for e in reversed(events) if e[0] == key and e[1] < at and e[k] is not None), None)
                                 for k in (2, 3)) for key, at in rows}
    found = latest_before(spark.createDataFrame(rows, "k string, at long"),
                          spark.createDataFrame(events, "k string, at long, x long, y long"), "k", "at", ["x", "y"], width)
    assert {(r.k, r.at): (r.x, r.y) for r in found.collect()} == expected
