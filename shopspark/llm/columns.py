"""Carry a table's other columns through work that adds columns of its own."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OTHERS = "others"


def set_aside(table: DataFrame, *used: str) -> DataFrame:
    """The columns ``used``, and all others in one named ``others``, whatever their names."""
    others = [F.col(f"`{c}`") for c in table.columns if c not in used]
    return table.select(*used, F.struct(F.lit(0), *others).alias(OTHERS))


def put_back(table: DataFrame, columns: Iterable[str], *used: str) -> DataFrame:
    """``columns`` in their order again, after ``set_aside`` with the same ``used``."""
    return table.select(*[F.col(c) if c in used else F.col(OTHERS)[c].alias(c) for c in columns])
