"""Declarative data tests: not-null, unique, accepted values and relationships.

Each check returns a small DataFrame of failures. A suite runs all tests of a
table in one job that scans it once: its tested columns are counted by value,
together with the keys of all parent tables. The counts are combined on each
mapper, so a key holding a third of all rows is one row when it reaches the
shuffle.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions import short_key

log = logging.getLogger(__name__)


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: ``column_name`` and ``failures`` = rows where it is NULL."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {stacked}) as (column_name, failures)").select(
        "column_name", F.col("failures").cast("bigint")
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values seen more than once, with ``n_records``."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_records"))
        .filter(F.col("n_records") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: list) -> DataFrame:
    """Non-NULL values outside ``values`` (compared exactly), with ``n_records``."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_records"))
    )


def orphan_keys(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Distinct non-NULL child keys with no parent row, and how many child rows hold each."""
    keys = (
        child.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("_key"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )
    parents = parent.select(F.col(field).alias("_key")).filter(F.col("_key").isNotNull()).distinct()
    return keys.join(parents, "_key", "left_anti")


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """One row: ``orphans`` = child rows whose non-NULL ``column`` matches no parent ``field``."""
    return orphan_keys(child, column, parent, field).agg(
        F.coalesce(F.sum("n_records"), F.lit(0)).cast("bigint").alias("orphans")
    )


@dataclass(frozen=True)
class Rule:
    """One declared test: ``check`` is ``not_null``, ``unique``, ``accepted_values`` or ``relationships``."""

    model: str
    column: str
    check: str
    values: tuple = ()
    parent: str | None = None
    field: str | None = None


def column_faults(df: DataFrame, rules: list[Rule], parents: dict[str, DataFrame]) -> DataFrame:
    """What is wrong with the columns that ``rules`` name, in one scan of the table.

    One row per column: ``not_null`` counts its NULL rows, ``unique`` its
    non-NULL values held more than once, ``accepted_values`` the non-NULL rows
    outside the accepted list (NULL without one) and ``relationships`` the
    non-NULL rows without a parent. A fault counts whether or not a rule looks
    for it, except that columns tested for NULLs alone are not counted by value.
    """
    valued = {r.column for r in rules if r.check != "not_null"}
    columns = sorted({r.column for r in rules})
    # Whole numbers are counted as they are, all other values by their text, in short form.
    whole = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))}

    def entry(column: str, value: Column) -> Column:
        number = value.try_cast("bigint") if column in whole else F.lit(None).cast("bigint")
        text = F.lit(None).cast("binary") if column in whole else short_key(value.cast("string"))
        return F.struct(F.lit(columns.index(column)).alias("place"), number.alias("number"), text.alias("text"))

    shown = lambda c: F.col(c) if c in valued else F.when(F.col(c).isNotNull(), 0)
    entries = df.select(F.explode(F.array(*[entry(c, shown(c)) for c in columns])).alias("e")).select("e.*", F.lit(1).alias("n"), F.lit(False).alias("known"))
    filled = F.col("number").isNotNull() | F.col("text").isNotNull()
    for r in rules:
        if r.check == "relationships":
            keys = parents[r.parent].select(entry(r.column, F.col(r.field)).alias("e")).select("e.*").where(filled)
            entries = entries.union(keys.select("*", F.lit(0).alias("n"), F.lit(True).alias("known")))
    counts = entries.groupBy("place", "number", "text").agg(F.sum("n").alias("n"), F.max("known").alias("known"))
    n, outside = F.col("n"), F.lit(None).cast("boolean")
    for r in rules:
        if r.check == "accepted_values":
            value = F.col("number") if r.column in whole else F.col("text")
            accepted = [F.lit(v) if r.column in whole else short_key(F.lit(v).cast("string")) for v in r.values]
            outside = F.when(F.col("place") == columns.index(r.column), ~value.isin(*accepted)).otherwise(outside)
    total = lambda of: F.coalesce(F.sum(F.when(of, n)), F.lit(0)).cast("bigint")
    name = F.element_at(F.array(*map(F.lit, columns)), F.col("place") + 1).alias("column_name")
    return counts.where("n > 0").groupBy("place").agg(
        total(~filled).alias("not_null"),
        F.count_if(filled & (n > 1)).alias("unique"),
        total(filled & outside).alias("accepted_values"),
        total(filled & ~F.col("known")).alias("relationships"),
    ).select(name, "not_null", "unique", "accepted_values", "relationships")


def run_rules(tables: dict[str, DataFrame], rules: list[Rule], workers: int = 8) -> DataFrame:
    """Run declared tests; one row per test with ``model, column_name, check, failures``.

    ``failures`` is as in ``column_faults``. Each table is one job, and the jobs
    run side by side; one row for each tested column reaches the driver. A test
    that can't run, such as one of a missing table or column, is logged and has
    NULL ``failures``; the others go on.
    """
    spark = next(iter(tables.values())).sparkSession

    def possible(r: Rule) -> bool:
        needed = [(r.model, r.column), *([(r.parent, r.field)] if r.parent else [])]
        missing = [f"{table}.{column}" for table, column in needed if table not in tables or column not in tables[table].columns]
        if missing:
            log.error("data test %s of %s.%s could not run without %s", r.check, r.model, r.column, ", ".join(missing))
        return not missing

    by_model: dict[str, list[Rule]] = {}
    for r in rules:
        if possible(r):
            by_model.setdefault(r.model, []).append(r)

    def evaluate(model: str) -> dict[tuple[str, str, str], int]:
        own = by_model[model]
        try:
            found = {row["column_name"]: row for row in column_faults(tables[model], own, tables).collect()}
        except Exception as exc:
            log.error("the data tests of %s could not run: %s", model, exc)
            return {}
        return {(model, r.column, r.check): int(found[r.column][r.check]) if r.column in found else 0 for r in own}

    failures: dict[tuple[str, str, str], int] = {}
    with ThreadPoolExecutor(max_workers=workers) as pool:
        for part in pool.map(evaluate, by_model):
            failures |= part
    results = [(r.model, r.column, r.check, failures.get((r.model, r.column, r.check))) for r in rules]
    return spark.createDataFrame(results, "model string, column_name string, check string, failures bigint")
