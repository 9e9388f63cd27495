"""Type 2 (versioned) customer dimension.

Each row is one version of a customer, keyed by ``customer_sk``, the hash of
the customer's id and attributes; the same hash is the change detector. A run
applies one source snapshot:

1. detect customers that are new or whose hash differs from their current
   version (customers missing from the snapshot are left alone);
2. close the current version of each changed customer at ``as_of``;
3. open a current version for each new or changed customer at ``as_of``;
4. upsert closed and opened rows on ``customer_sk`` (delete, then insert).

Because the key has no time part, a customer going A, B, A ends with two rows:
re-opening A replaces the closed A. Intervals are half-open
``[effective_start, effective_end)`` and open rows end at 9999-12-31.

All steps are joins on ``customer_id`` or ``customer_sk`` (unique per side),
so they partition cleanly and never build a hot group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions import customer_sk, short_key
from starmart.operators.upsert import upsert_delete_insert

OPEN_END = dt.datetime(9999, 12, 31, 0, 0, 0)


class SnapshotKeyError(ValueError):
    """A snapshot holds a customer id more than once and must not be applied."""


def as_of_midnight(day: dt.date) -> dt.datetime:
    """The run time of a daily run: its date at 00:00:00."""
    return dt.datetime(day.year, day.month, day.day)


def with_customer_sk(customers: DataFrame) -> DataFrame:
    """Customer rows with their version key appended."""
    return customers.select(*schemas.CUSTOMER_COLUMNS, customer_sk().alias("customer_sk"))


def _ts(value: dt.datetime):
    return F.lit(value).cast("timestamp_ntz")


def _dimension_rows(df: DataFrame, start, end, current: bool) -> DataFrame:
    return df.select(
        "customer_sk",
        *schemas.CUSTOMER_COLUMNS,
        (start if not isinstance(start, dt.datetime) else _ts(start)).alias("effective_start"),
        _ts(end).alias("effective_end"),
        F.lit(current).alias("is_current"),
    )


def scd2_initial_load(snapshot: DataFrame, as_of: dt.datetime) -> DataFrame:
    """First load (and full refresh): every customer current from ``as_of``."""
    return _dimension_rows(with_customer_sk(snapshot), as_of, OPEN_END, True)


def scd2_detect_changes(snapshot: DataFrame, dim: DataFrame) -> DataFrame:
    """New customers and customers whose hash differs from their current version.

    Output: the seven customer columns, the new ``customer_sk`` and
    ``current_customer_sk`` (NULL for new customers). Customers missing from
    the snapshot produce nothing.
    """
    current = dim.filter(F.col("is_current")).select(
        "customer_id", F.col("customer_sk").alias("current_customer_sk")
    )
    # Hashed after the join, so that the shuffle does not carry the hashes.
    joined = snapshot.join(current, "customer_id", "left").withColumn("customer_sk", customer_sk())
    return joined.filter(
        F.col("current_customer_sk").isNull() | (F.col("customer_sk") != F.col("current_customer_sk"))
    ).select(*schemas.CUSTOMER_COLUMNS, "customer_sk", "current_customer_sk")


def scd2_expire_rows(dim: DataFrame, changes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The current versions of changed customers, closed at ``as_of``.

    Key, attributes and start stay as stored. A semi join keeps exactly one
    closed row per current row even if ``changes`` repeated a customer.
    """
    current = dim.filter(F.col("is_current"))
    changed_ids = changes.filter(F.col("current_customer_sk").isNotNull()).select("customer_id")
    closing = current.join(changed_ids, "customer_id", "left_semi")
    return closing.select(
        "customer_sk",
        *schemas.CUSTOMER_COLUMNS,
        "effective_start",
        _ts(as_of).alias("effective_end"),
        F.lit(False).alias("is_current"),
    )


def scd2_new_versions(changes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """A current version from ``as_of`` for each new or changed customer."""
    return _dimension_rows(changes, as_of, OPEN_END, True)


def changed_ids(snapshot: DataFrame, dim: DataFrame) -> DataFrame:
    """Ids of the customers that ``scd2_detect_changes`` finds, from a shuffle of ids and short hashes alone."""
    new = snapshot.select("customer_id", short_key(customer_sk()).alias("new"))
    current = dim.filter(F.col("is_current")).select("customer_id", short_key(F.col("customer_sk")).alias("current"))
    return new.join(current, "customer_id", "left").filter(F.col("current").isNull() | (F.col("new") != F.col("current"))).select("customer_id")


def only_customers(customers: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of the customers in ``ids``, which are broadcast; a NULL id equals a NULL id."""
    wanted = F.broadcast(ids.select(F.col("customer_id").alias("_wanted")))
    return customers.join(wanted, F.col("customer_id").eqNullSafe(F.col("_wanted")), "left_semi")


def scd2_delta(snapshot: DataFrame, dim: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Closed and opened rows of one run, before they are upserted."""
    changes = scd2_detect_changes(snapshot, dim)
    return scd2_expire_rows(dim, changes, as_of).unionByName(scd2_new_versions(changes, as_of))


def apply_delta(previous: DataFrame, delta: DataFrame, delta_rows: int | None = None) -> DataFrame:
    """Upsert closed and opened rows on ``customer_sk``.

    A delta with a known, small row count has its keys broadcast, so the
    stored dimension is filtered in place rather than shuffled.
    """
    return upsert_delete_insert(previous, delta, ["customer_sk"], delta_rows).select(
        *schemas.DIM_CUSTOMERS.fieldNames()
    )


def dim_customers(snapshot: DataFrame, previous: DataFrame | None, as_of: dt.datetime) -> DataFrame:
    """The dimension after applying one snapshot at ``as_of``.

    With no previous dimension this is the first load. Otherwise the closed
    and opened rows replace stored rows with the same ``customer_sk`` and are
    inserted. Applying the same snapshot again changes nothing.
    """
    if previous is None:
        return scd2_initial_load(snapshot, as_of)
    return apply_delta(previous, scd2_delta(snapshot, previous, as_of))


def snapshot_key_check(snapshots: DataFrame) -> DataFrame:
    """Per snapshot: rows, distinct ids, ids held more than once and a pass flag.

    Counts per (snapshot, id) are combined map-side before the shuffle, so the
    check costs one pass and a shuffle of at most one row per id.
    """
    per_id = snapshots.groupBy("snapshot_date", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.groupBy("snapshot_date").agg(
        F.sum("n").cast("bigint").alias("customers"),
        F.count("customer_id").cast("bigint").alias("distinct_ids"),
        F.count_if(F.col("n") > 1).cast("bigint").alias("repeated_ids"),
    ).withColumn("passed", F.col("repeated_ids") == 0)


def require_unique_ids(snapshot: DataFrame) -> None:
    """Refuse a snapshot that holds a customer id twice (raises before any write)."""
    repeated = snapshot.groupBy("customer_id").count().filter("count > 1").limit(1).collect()
    if repeated:
        raise SnapshotKeyError(
            f"snapshot holds customer_id {repeated[0]['customer_id']} more than once"
        )


def scd2_history(snapshots: DataFrame) -> DataFrame:
    """The dimension after applying every snapshot in date order, in one pass.

    Equivalent to the run-by-run application (each snapshot at its date's
    midnight), but computed as a backfill: per customer, a *change point* is a
    snapshot whose hash differs from the customer's previous present hash (or
    the first appearance). Each hash keeps its latest change point, which
    starts the row; the customer's next change point ends it, and the row is
    current when there is none. So A, B, A gives B closed at the third date
    and A current, and a snapshot without the customer changes nothing.

    One shuffle on ``customer_id``; both windows reuse that partitioning, and a
    customer holds at most one row per snapshot. Snapshots must hold each
    customer once (see ``snapshot_key_check``).
    """
    hashed = snapshots.select("snapshot_date", *schemas.CUSTOMER_COLUMNS, customer_sk().alias("customer_sk"))
    by_customer = Window.partitionBy("customer_id").orderBy("snapshot_date")
    changes = hashed.withColumn("_prev", F.lag("customer_sk").over(by_customer)).filter(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("customer_sk"))
    )
    spans = changes.withColumn("_next", F.lead("snapshot_date").over(by_customer))
    latest = Window.partitionBy("customer_id", "customer_sk").orderBy(F.col("snapshot_date").desc())
    final = spans.withColumn("_rank", F.row_number().over(latest)).filter("_rank = 1")
    return final.select(
        "customer_sk",
        *schemas.CUSTOMER_COLUMNS,
        F.col("snapshot_date").cast("timestamp_ntz").alias("effective_start"),
        F.coalesce(F.col("_next").cast("timestamp_ntz"), _ts(OPEN_END)).alias("effective_end"),
        F.col("_next").isNull().alias("is_current"),
    )


def history_integrity(dim: DataFrame) -> DataFrame:
    """Per customer: versions, current versions, first and last start, overlap flag.

    Two half-open intervals of one customer intersect when, ordered by start,
    one starts before the previous one ends; a running maximum of earlier ends
    finds that with one sort per customer instead of comparing all pairs.
    """
    ordered = Window.partitionBy("customer_id").orderBy("effective_start", "effective_end")
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    marked = dim.withColumn("_prev_end", F.max("effective_end").over(earlier)).withColumn(
        "_overlap",
        F.col("_prev_end").isNotNull()
        & (F.col("effective_start") < F.col("_prev_end"))
        & (F.col("effective_start") < F.col("effective_end")),
    )
    return marked.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_versions"),
        F.count_if(F.col("is_current")).cast("bigint").alias("n_current"),
        F.min("effective_start").alias("first_start"),
        F.max("effective_start").alias("last_start"),
        F.bool_or("_overlap").alias("overlapping"),
    )
