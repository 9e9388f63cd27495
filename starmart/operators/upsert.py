"""Keyed delete-and-insert, the upsert used by incremental models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Deltas with at most this many distinct keys have their key list broadcast to
# the anti join, so the (large) stored table is not shuffled.
BROADCAST_KEYS = 2_000_000


def upsert_delete_insert(
    target: DataFrame, delta: DataFrame, keys: list[str], delta_keys_bound: int | None = None, insert: bool = True
) -> DataFrame:
    """Target rows whose key is not in the delta, plus every delta row.

    The delta is inserted as given: repeated keys in it stay repeated. Columns
    are aligned by name, so the delta's column order does not matter. When
    the caller knows the delta has at most ``BROADCAST_KEYS`` rows
    (``delta_keys_bound``, for example counted while the delta was written),
    its key list is broadcast and the stored table is filtered where it lies;
    otherwise both sides are shuffled on the key. Without ``insert`` the rows
    are only deleted, and the delta needs no more than the keys.
    """
    delta_keys = delta.select(*keys)
    if delta_keys_bound is not None and delta_keys_bound <= BROADCAST_KEYS:
        delta_keys = F.broadcast(delta_keys)
    else:
        delta_keys = delta_keys.distinct()
    kept = target.join(delta_keys, keys, "left_anti")
    return kept.select(*target.columns).unionByName(delta.select(*target.columns)) if insert else kept
