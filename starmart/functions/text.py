"""Text normalisation for grouping free-text categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized_class(c: Column | str) -> Column:
    """Travel class with surrounding spaces removed and lower-cased.

    ``'ECONOMY '``, ``' Economy'`` and ``'economy'`` all become ``'economy'``;
    NULL stays NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(c))


# Words that mark the hours and minutes parts of a written duration, in the
# forms the booking source uses: "2h 35m", "2 hours 35 minutes", "155 min" and
# the Indonesian "2 jam 35 menit".
HOUR_WORDS = "h|hr|hrs|hour|hours|jam"
MINUTE_WORDS = "m|min|mins|minute|minutes|menit"


def duration_minutes(c: Column | str) -> Column:
    """A free-text flight duration in whole minutes; NULL when no form matches.

    Reads ``HH:MM`` clocks and texts made of an hours part and/or a minutes
    part ("2h 35m", "2 hours 35 minutes", "155 min", "2 jam 35 menit"), case
    and spacing aside. Anything else stays NULL rather than being guessed.
    """
    c = F.col(c) if isinstance(c, str) else c
    text = F.lower(F.trim(c))
    clock = r"^(\d{1,2}):(\d{2})$"
    hours = rf"(\d+)\s*(?:{HOUR_WORDS})(?![a-z])"
    minutes = rf"(\d+)\s*(?:{MINUTE_WORDS})(?![a-z])"
    whole = rf"^(?:\d+\s*(?:{HOUR_WORDS}))?\s*(?:\d+\s*(?:{MINUTE_WORDS}))?$"

    def part(pattern: str, group: int) -> Column:
        value = F.regexp_extract(text, pattern, group)
        return F.when(value == "", F.lit(0)).otherwise(value.cast("int"))

    return (
        F.when(text.rlike(clock), part(clock, 1) * 60 + part(clock, 2))
        .when(text.rlike(whole) & (text != ""), part(hours, 1) * 60 + part(minutes, 1))
        .cast("int")
    )
