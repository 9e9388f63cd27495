"""Exact decimal arithmetic for prices, totals and averages.

Prices are ``decimal(12,2)``; totals are stored as ``decimal(38,2)`` and
averages as ``decimal(38,6)``, rounded half up. Keeping prices at precision 12
matters: Spark keeps the average of a ``decimal(12,2)`` exact, while a lower
precision lets the optimizer switch it to floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(12,2)"
TOTAL = "decimal(38,2)"
AVERAGE = "decimal(38,6)"
SCORE = "decimal(3,1)"


def money(c: Column | str) -> Column:
    """A whole-unit price as a two-place decimal."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(MONEY)


def total_2(c: Column | str) -> Column:
    """Sum of a money column, as ``decimal(38,2)`` (an aggregate)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c).cast(TOTAL)


def mean_6(c: Column | str) -> Column:
    """Mean of a money column rounded half up to six places (an aggregate)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.avg(c).cast(AVERAGE)


def ratio_6(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` rounded half up to six places.

    The numerator is a decimal total and the denominator a count; decimal
    division keeps the quotient exact before the final rounding.
    """
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.round(n.cast(TOTAL) / d.cast("decimal(20,0)"), 6).cast(AVERAGE)


def round_score(c: Column | str) -> Column:
    """A hotel score rounded half away from zero to one decimal.

    A score whose rounded value needs more than two integer digits fails the
    job (whatever the session's ANSI setting); NaN counts as a missing score.
    """
    c = F.col(c) if isinstance(c, str) else c
    rounded = F.round(c, 1)
    return (
        F.when(c.isNull() | F.isnan(c), F.lit(None).cast(SCORE))
        .when(
            F.abs(rounded) >= 100,
            F.raise_error(F.concat(F.lit("hotel_score out of range: "), c.cast("string"))),
        )
        .otherwise(rounded.cast(SCORE))
    )
