"""Current state of a source merged from its daily extracts.

Each extract re-delivers some rows; per natural key the row from the latest
extract wins and exact copies count once. The merge is one shuffle on the
key followed by a per-key ``row_number``; Spark's window group limit pushes a
partial top-1 below the shuffle, so copies and superseded versions are
dropped before they cross the network. Keys hold a handful of versions, so
no key can grow into a hot group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def extracted_by(df: DataFrame, run_date: dt.date | None, column: str = "extract_date") -> DataFrame:
    """Rows delivered on or before ``run_date`` (all rows when it is None)."""
    if run_date is None:
        return df
    return df.filter(F.col(column) <= F.lit(run_date))


def latest_per_key(df: DataFrame, keys: list[str], order: str = "extract_date") -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    Rows equal in the key and ``order`` are assumed to be exact copies, so
    any one of them represents the group.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def merge_source(
    df: DataFrame, keys: list[str], run_date: dt.date | None = None, order: str = "extract_date"
) -> DataFrame:
    """Current state of a source as of ``run_date``: the latest delivered row per key."""
    return latest_per_key(extracted_by(df, run_date, order), keys, order)


def delivery_spans(
    df: DataFrame, keys: list[str], through: dt.date | None = None, order: str = "extract_date"
) -> DataFrame:
    """Every row delivered up to ``through``, with the date at which a later delivery of its key replaces it.

    ``replaced_on`` is NULL for the latest row of a key. So one shuffle gives
    the current state at every date (``current_on``). Copies count once.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    spans = extracted_by(df, through, order).withColumn("replaced_on", F.lead(order).over(w))
    return spans.filter(F.col("replaced_on").isNull() | (F.col("replaced_on") > F.col(order)))


def current_on(spans: DataFrame, date: dt.date, order: str = "extract_date") -> DataFrame:
    """The rows of ``delivery_spans`` that are current at ``date``: the same rows as ``merge_source`` gives."""
    replaced = F.col("replaced_on")
    return extracted_by(spans, date, order).filter(replaced.isNull() | (replaced > F.lit(date))).drop("replaced_on")


# Deltas up to this many rows have their keys broadcast to the stored state.
BROADCAST_DELTA_ROWS = 2_000_000


def upsert_latest(
    current: DataFrame,
    delta: DataFrame,
    keys: list[str],
    order: str = "extract_date",
    delta_rows: int | None = None,
) -> DataFrame:
    """Merge newly delivered rows into a stored current state.

    The delta is first reduced to one row per key (its latest row); per key
    the row from the later extract wins, stored or delivered (a delivered row
    wins a tie, as rows equal in key and extract are copies). Applying the
    same delta twice gives the same result.

    With ``delta_rows`` known and at most ``BROADCAST_DELTA_ROWS``, the
    delta's keys and extract dates are broadcast to the stored state, which is
    filtered where it lies: only the delta is shuffled, so a daily merge costs
    a scan of the state plus the size of the day's extract. Otherwise both are
    merged with one shuffle on the key.
    """
    kept, fresh = upsert_latest_apart(current, delta, keys, order, delta_rows)
    return fresh if kept is None else kept.unionByName(fresh)


def upsert_latest_apart(
    current: DataFrame,
    delta: DataFrame,
    keys: list[str],
    order: str = "extract_date",
    delta_rows: int | None = None,
) -> tuple[DataFrame | None, DataFrame]:
    """The rows of ``upsert_latest`` in two frames: stored rows that stay where they lie, and all others.

    The first is None if the stored rows had to be shuffled.
    """
    fresh = latest_per_key(delta, keys, order)
    if delta_rows is None or delta_rows > BROADCAST_DELTA_ROWS:
        return None, latest_per_key(current.unionByName(fresh), keys, order)
    fresh_keys = F.broadcast(fresh.select(*keys, F.col(order).alias("_fresh_order")))
    stored = current.join(fresh_keys, keys, "left")
    kept = stored.filter(F.col("_fresh_order").isNull() | (F.col(order) > F.col("_fresh_order")))
    newer_stored = stored.filter(F.col(order) > F.col("_fresh_order")).select(*keys)
    fresh_kept = fresh.join(F.broadcast(newer_stored), keys, "left_anti")
    return kept.drop("_fresh_order").select(*current.columns), fresh_kept.select(*current.columns)
