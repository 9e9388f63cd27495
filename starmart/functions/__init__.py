"""Column expressions shared by the warehouse models.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from starmart.functions.calendar import (
    date_key,
    day_name,
    is_weekend,
    month_name,
    month_start,
)
from starmart.functions.keys import booking_sk, customer_sk, long_key, short_key
from starmart.functions.money import mean_6, money, ratio_6, round_score, total_2
from starmart.functions.text import duration_minutes, normalized_class

__all__ = [
    "booking_sk",
    "customer_sk",
    "date_key",
    "day_name",
    "duration_minutes",
    "is_weekend",
    "long_key",
    "mean_6",
    "money",
    "month_name",
    "month_start",
    "normalized_class",
    "ratio_6",
    "round_score",
    "short_key",
    "total_2",
]
