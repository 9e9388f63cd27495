"""Contracts and constraints checked before a table is published.

Parquet stores no primary or foreign keys and a writer would silently cast,
drop or add columns, so every final table passes these checks first:

* the declared contract (names, types, order), aligning columns by name;
* the primary key: no NULL part, no repeated value;
* foreign keys: every non-NULL key has a parent row;
* for incremental loads, the delta's columns equal the stored table's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.quality import Rule, column_faults


class ContractViolation(ValueError):
    """A table does not meet its declared contract or constraints."""


def _castable(have: T.DataType, want: T.DataType) -> bool:
    if have == want:
        return True
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)
    if isinstance(want, T.DecimalType) and isinstance(have, numeric):
        return True
    if isinstance(want, T.LongType) and isinstance(have, (T.ByteType, T.ShortType, T.IntegerType)):
        return True
    if isinstance(want, T.IntegerType) and isinstance(have, (T.ByteType, T.ShortType)):
        return True
    return False


def contract_mismatches(df: DataFrame, contract: T.StructType) -> list[str]:
    """Missing, extra and mistyped columns of ``df`` against the contract."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in contract.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif not _castable(have[f.name], f.dataType):
            problems.append(
                f"column {f.name} is {have[f.name].simpleString()}, contract says {f.dataType.simpleString()}"
            )
    for name in have:
        if name not in contract.fieldNames():
            problems.append(f"extra column {name}")
    return problems


def enforce_contract(df: DataFrame, contract: T.StructType) -> DataFrame:
    """``df`` in contract order and types, aligned by name; raises on any mismatch.

    Decimal columns of another precision (such as a sum's ``decimal(22,2)``)
    and narrower integers are cast to the contract's type.
    """
    problems = contract_mismatches(df, contract)
    if problems:
        raise ContractViolation("; ".join(problems))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in contract.fields])


def schema_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A stored schema as rows: 1-based ``position``, ``column_name``, ``data_type``."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def primary_key_violations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Key values that have a NULL part or occur in more than one row, with ``n_records``."""
    any_null = F.lit(False)
    for c in columns:
        any_null = any_null | F.col(c).isNull()
    counted = df.groupBy(*columns).agg(F.count(F.lit(1)).cast("bigint").alias("n_records"))
    return counted.filter((F.col("n_records") > 1) | any_null)


def require_primary_key(df: DataFrame, columns: list[str], table: str) -> None:
    """Raise unless the key columns are filled and unique.

    Keys are counted by a hash first, as text keys take several times its
    space in the shuffle. Where no hash occurs twice no key does; otherwise the
    keys themselves are counted.
    """
    filled = F.lit(True)
    for c in columns:
        filled = filled & F.col(c).isNotNull()
    hashes = df.select(F.when(filled, F.xxhash64(*columns)).alias("hash")).groupBy("hash").count()
    if hashes.filter("hash IS NULL OR count > 1").isEmpty():
        return
    bad = primary_key_violations(df, columns).limit(1).collect()
    if bad:
        raise ContractViolation(f"{table}: primary key {columns} violated by {bad[0].asDict()}")


def foreign_key_violations(
    fact: DataFrame, keys: list[tuple[str, DataFrame, str]]
) -> DataFrame:
    """Per foreign key: ``column_name`` and ``violations`` = rows whose non-NULL key has no parent.

    ``keys`` lists (fact column, parent table, parent column). The fact is
    scanned once for all of them, and reduced to one row per key on each
    mapper, so skewed keys never meet the shuffle as many rows.
    """
    rules = [Rule("fact", column, "relationships", parent=column, field=field) for column, _, field in keys]
    faults = column_faults(fact, rules, {column: parent for column, parent, _ in keys})
    names = fact.sparkSession.createDataFrame([(column,) for column, _, _ in keys], "column_name string")
    violations = F.coalesce("relationships", F.lit(0)).cast("bigint").alias("violations")
    return names.join(F.broadcast(faults), "column_name", "left").select("column_name", violations)


def require_foreign_keys(fact: DataFrame, keys: list[tuple[str, DataFrame, str]], table: str) -> None:
    """Raise if any foreign key of ``fact`` has a violation."""
    bad = [r for r in foreign_key_violations(fact, keys).collect() if r["violations"]]
    if bad:
        detail = ", ".join(f"{r['column_name']}: {r['violations']}" for r in bad)
        raise ContractViolation(f"{table}: foreign keys without parent ({detail})")


def schema_changes(stored: T.StructType, delta: T.StructType) -> list[tuple[str, str, str | None, str | None]]:
    """(column_name, change, stored_type, delta_type) for every added, removed or retyped column.

    Column order alone is not a change. Types are Spark type names in lower case.
    """
    have = {f.name: f.dataType for f in stored.fields}
    new = {f.name: f.dataType for f in delta.fields}
    out = []
    for name, dtype in have.items():
        if name not in new:
            out.append((name, "removed", dtype.simpleString(), None))
        elif new[name] != dtype:
            out.append((name, "retyped", dtype.simpleString(), new[name].simpleString()))
    for name, dtype in new.items():
        if name not in have:
            out.append((name, "added", None, dtype.simpleString()))
    return out


def require_same_schema(stored: T.StructType, delta: T.StructType, table: str) -> None:
    """Fail an incremental load whose delta columns differ from the stored table's."""
    changes = schema_changes(stored, delta)
    if changes:
        raise ContractViolation(f"{table}: incremental delta changes the schema: {changes}")
