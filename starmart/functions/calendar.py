"""Calendar expressions for the date dimension and monthly reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month and weekday names are padded with blanks to the longest English name
# ("September", "Wednesday"), as a fixed-width calendar label.
NAME_WIDTH = 9


def date_key(d: Column | str) -> Column:
    """Integer ``yyyymmdd`` key of a date (2024-05-05 gives 20240505)."""
    d = F.col(d) if isinstance(d, str) else d
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_name(d: Column | str) -> Column:
    """English month name, blank-padded to nine characters."""
    d = F.col(d) if isinstance(d, str) else d
    return F.rpad(F.date_format(d, "MMMM"), NAME_WIDTH, " ")


def day_name(d: Column | str) -> Column:
    """English weekday name, blank-padded to nine characters."""
    d = F.col(d) if isinstance(d, str) else d
    return F.rpad(F.date_format(d, "EEEE"), NAME_WIDTH, " ")


def is_weekend(d: Column | str) -> Column:
    """True on Saturdays and Sundays (Spark numbers Sunday 1 and Saturday 7)."""
    d = F.col(d) if isinstance(d, str) else d
    return F.dayofweek(d).isin(1, 7)


def month_start(d: Column | str) -> Column:
    """First day of the date's month."""
    d = F.col(d) if isinstance(d, str) else d
    return F.trunc(d, "month")
