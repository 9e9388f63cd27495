"""Dimension lookups that stay balanced when one key holds a large share of rows.

A fact looks up one value per row in a dimension whose key is unique. Two
plans cover every size:

* the dimension is small enough (counted, not guessed): broadcast it, so the
  fact is never shuffled;
* otherwise the fact's hot keys, those holding at least ``HOT_KEY_ROWS``
  rows, are found with a map-side-combined count; at most the
  ``BROADCAST_ROWS`` heaviest are taken. Their dimension rows (one per hot
  key) are broadcast to the hot fact rows, and only the remaining rows take
  part in the shuffled join. Every key left out holds at most
  ``fact rows / BROADCAST_ROWS`` rows, so a key that holds a third of all
  rows never lands in one task, and no row is left out. Rows without a key
  match nothing and take no part in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import shared_root

# Dimensions up to this many rows are broadcast outright.
BROADCAST_ROWS = 1_000_000
# A fact key with at least this many rows is handled outside the shuffle.
HOT_KEY_ROWS = 200_000


def lookup(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    dim_rows: int | None = None,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Left join ``facts`` to ``dim`` (unique on ``key``), balanced under skew.

    Every fact row is kept once; facts whose key is NULL or missing from the
    dimension get NULL dimension columns. ``dim_rows`` may carry a known row
    count of the dimension; otherwise it is counted.
    """
    if dim_rows is None:
        dim_rows = dim.count()
    if dim_rows <= BROADCAST_ROWS:
        return facts.join(F.broadcast(dim), key, "left")

    shared_root(facts.sparkSession)
    nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in dim.schema.fields if f.name != key]
    unkeyed = facts.filter(F.col(key).isNull()).select("*", *nothing)
    facts = facts.filter(F.col(key).isNotNull())
    hot_keys = (
        facts.groupBy(key)
        .count()
        .filter(F.col("count") >= hot_key_rows)
        .orderBy(F.col("count").desc())
        .limit(BROADCAST_ROWS)
        .select(key)
        .checkpoint(eager=True)
    )
    if hot_keys.isEmpty():
        return facts.join(dim, key, "left").unionByName(unkeyed)
    hot_dim = dim.join(F.broadcast(hot_keys), key, "left_semi")
    hot_part = facts.join(F.broadcast(hot_keys), key, "left_semi").join(
        F.broadcast(hot_dim), key, "left"
    )
    cold_part = facts.join(F.broadcast(hot_keys), key, "left_anti").join(dim, key, "left")
    return hot_part.unionByName(cold_part).unionByName(unkeyed)
