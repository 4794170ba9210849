"""Russian display labels: order statuses and the plural form of 'item'."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order status labels shown to customers, by status code.
ORDER_STATUS_LABELS = {
    "processing": "Обрабатывается",
    "confirmed": "Подтверждён",
    "shipping": "В доставке",
    "delivered": "Доставлен",
    "cancelled": "Отменён",
}

# Forms of the word 'item' for one, few (2-4) and many.
UNIT_WORDS = ("товар", "товара", "товаров")


def label_map(labels: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(labels.items())])


def order_status_label(status: Column, labels: dict[str, str] = ORDER_STATUS_LABELS) -> Column:
    """The status label, falling back to the status code itself."""
    return F.coalesce(F.try_element_at(label_map(labels), status), status)


def unit_word(n: Column, words: tuple[str, str, str] = UNIT_WORDS) -> Column:
    """Russian plural: 'many' when |n| mod 100 is 11..19, else by the last digit."""
    a = F.abs(n)
    last2 = a % 100
    last = a % 10
    one, few, many = words
    return (F.when((last2 >= 11) & (last2 <= 19), F.lit(many))
            .when(last == 1, F.lit(one))
            .when((last >= 2) & (last <= 4), F.lit(few))
            .otherwise(F.lit(many)))
