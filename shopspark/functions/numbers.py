"""Exact rounding and Russian-style number texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NBSP = "\u00a0"  # no-break space
RUBLE = "\u20bd"  # ruble sign


def mean_tenths_half_up(total: Column, count: Column) -> Column:
    """Exact mean ``total / count`` rounded half up to one decimal.

    Computed in whole tenths as floor((20*total + count) / (2*count)), so no
    intermediate rounding can move a value such as 4.2499975 up to 4.3.
    Returns ``decimal(2,1)``; 0.0 when ``count`` is 0.
    """
    num = total.cast("long") * 20 + count.cast("long")
    den = count.cast("long") * 2
    tenths = ((num - F.pmod(num, den)) / den).cast("long")
    return (F.when(count > 0, tenths.cast("decimal(20,0)") / 10)
            .otherwise(F.lit(0)).cast("decimal(2,1)"))


def money_text(amount: Column) -> Column:
    """Money in Russian style: '1 499 ₽', '599,5 ₽'.

    Integer digits grouped by three with a no-break space, a decimal comma,
    up to three decimals without trailing zeros, then a space and the ruble
    sign. NULL stays NULL.
    """
    grouped = F.call_function("format_number", amount, F.lit("#,##0.###"))
    return F.concat(F.translate(grouped, ",.", NBSP + ","), F.lit(" " + RUBLE))
