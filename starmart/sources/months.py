"""Upserts into tables stored by month, which write only the months they touch.

A month is touched if it gains a row, or if it holds the stored row of a key
that arrives again. All other months stay as they lie. The stored table is
read whole for its keys and dates alone.

In a touched month the stored rows that stay are copied without a shuffle, as
they already lie by month. Each upsert adds small files that way, so a table
with many of them is dealt anew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.sources.store import TableStore

# Deltas with at most this many rows have their keys broadcast to the stored table.
BROADCAST_KEYS = 2_000_000

# Touched months with more files than this on average are shuffled into few files again.
FILES_OF_A_MONTH = 16


def month_of(day: Column) -> Column:
    """Month ``yyyymm`` of a day given as ``yyyymmdd``; 0 for rows without a date."""
    return F.coalesce(F.floor(day / 100).cast("int"), F.lit(0))


def touched_days(
    stored: DataFrame, delta: DataFrame, keys: list[str], day: Column, delta_rows: int, gone: DataFrame | None = None,
    only_gone: bool = False,
) -> dict[int, int]:
    """Days that gain or lose rows when ``delta`` replaces stored rows by key, and the keys in ``gone`` leave.

    Maps each day (0 for no date) to the number of stored rows it loses. One
    row for each day reaches the driver. With ``only_gone`` stored rows leave by
    the keys in ``gone`` alone, and ``delta_rows`` counts these.
    """
    arriving = delta.select(*keys) if gone is None else delta.select(*keys).union(gone.select(*keys))
    arriving = gone.select(*keys) if only_gone else arriving
    arriving = F.broadcast(arriving) if delta_rows <= BROADCAST_KEYS else arriving.distinct()
    number = F.coalesce(day.cast("int"), F.lit(0)).alias("day")
    losing = stored.join(arriving, keys, "left_semi").select(number, F.lit(1).alias("lost"))
    moved = losing.unionByName(delta.select(number, F.lit(0).alias("lost")))
    return {row["day"]: row["lost"] for row in moved.groupBy("day").agg(F.sum("lost").alias("lost")).collect()}


def upsert_months(
    store: TableStore,
    name: str,
    schema: T.StructType,
    delta: DataFrame,
    keys: list[str],
    day: Column,
    merge: Callable[[DataFrame, DataFrame], tuple[DataFrame | None, DataFrame]],
    delta_rows: int,
    version: int | None = None,
    publish: bool = True,
    gone: DataFrame | None = None,
    only_gone: bool = False,
) -> tuple[int | None, dict[int, int]]:
    """Merge ``delta`` into a table that ``write_parts`` stored by the month of ``day``.

    ``merge`` takes the stored rows of the touched months and the delta, and
    returns what these months hold afterwards: the stored rows that were not
    shuffled (None if all were), and all others. It also drops the stored rows
    whose keys are in ``gone``, if given; ``delta_rows`` counts both. Returns the new version (None
    for an empty delta, when nothing is written) and the touched days. With
    ``only_gone`` no other stored row has a key of the delta, and ``delta_rows``
    counts the keys in ``gone`` alone.
    """
    if not delta_rows and not only_gone and version is None:
        return None, {}
    days = touched_days(store.read(name, schema, before=version), delta, keys, day, delta_rows, gone, only_gone)
    months = {d // 100 for d in days}
    stored = store.read(name, schema, before=version, parts=months)
    kept, rows = merge(stored, delta)
    if kept is not None and len(stored.inputFiles()) > FILES_OF_A_MONTH * len(months):
        kept, rows = None, kept.unionByName(rows)
    return store.write_parts(name, rows, month_of(day), months, version, publish, in_place=kept), days
