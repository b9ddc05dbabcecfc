"""Exact money means.

The reports give mean fares rounded to cents, half away from zero, from the
exact mean of the decimal prices.  ``avg`` on a decimal rounds the quotient
to six places first, so 10,000 prices of 1.01 and 10,001 of 1.00 would give
1.01 instead of 1.00.  Here the mean is taken in integer cents: the sum of
cents and the count are both partial aggregates (they combine map-side), and
the final rounding is one integral division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareplane.functions.text import as_col


def cents_sum(price: Column | str) -> Column:
    """Exact sum of a decimal(10, 2) price in whole cents."""
    return F.sum((as_col(price).cast("decimal(12,2)") * 100).cast("decimal(38,0)"))


def mean_parts(price: Column | str, name: str) -> list[Column]:
    """Aggregates ``<name>__c`` (sum of cents) and ``<name>__n`` (count)."""
    return [cents_sum(price).alias(f"{name}__c"), F.count(as_col(price)).alias(f"{name}__n")]


def rounded_mean(name: str) -> Column:
    """Mean rounded to cents half away from zero, as a double, from ``mean_parts``."""
    c, n = f"`{name}__c`", f"`{name}__n`"
    return F.expr(
        f"CASE WHEN {n} > 0 THEN CAST(signum({c}) * ((2 * abs({c}) + {n}) div (2 * {n})) AS DOUBLE) / 100 END"
    ).alias(name)
