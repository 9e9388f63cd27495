"""Reading source tables with their declared schemas.

A source is read with the schema the warehouse declares for it, never an
inferred one. Before reading, the own schema of every part file (from its
Parquet footer, no data scan) is compared with the declaration, so a renamed,
missing, extra or retyped column fails the read instead of turning into
NULLs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starmart import schemas


class SchemaMismatch(ValueError):
    """A stored file does not have the declared columns and types."""


def schema_differences(actual: T.StructType, declared: T.StructType) -> list[str]:
    """Human-readable differences between two schemas, ignoring nullability and order."""
    have = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in declared.fields}
    out = []
    for name, dtype in want.items():
        if name not in have:
            out.append(f"missing column {name} {dtype.simpleString()}")
        elif have[name] != dtype:
            out.append(
                f"column {name} is {have[name].simpleString()}, declared {dtype.simpleString()}"
            )
    for name in have:
        if name not in want:
            out.append(f"unexpected column {name} {have[name].simpleString()}")
    return out


# Files already compared with their declaration: (path, size, modification time).
_VERIFIED: set[tuple[str, int, int]] = set()


def _file_identity(spark: SparkSession, path: str) -> tuple[str, int, int]:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(jvm_path)
    return path, int(summary.getLength()), int(fs.getFileStatus(jvm_path).getModificationTime())


def read_parquet(
    spark: SparkSession, path: str, schema: T.StructType, strict: bool = True
) -> DataFrame:
    """Read Parquet at ``path`` with a declared schema, in declared column order.

    With ``strict`` the stored schema of each part file is compared with the
    declaration first. That costs a small Spark job per part, so an unchanged
    part (same path, size and modification time) is compared once per process.
    """
    rows = spark.read.schema(schema).parquet(path)
    if strict:
        whole = _file_identity(spark, path)
        if whole not in _VERIFIED:
            with ThreadPoolExecutor(max_workers=16) as pool:
                list(pool.map(lambda part: _verify(spark, unquote(part), schema), rows.inputFiles()))
            _VERIFIED.add(whole)
    return rows.select(*schema.fieldNames())


def _verify(spark: SparkSession, part: str, schema: T.StructType) -> None:
    identity = _file_identity(spark, part)
    if identity not in _VERIFIED:
        problems = schema_differences(spark.read.parquet(part).schema, schema)
        if problems:
            raise SchemaMismatch(f"{part}: " + "; ".join(problems))
        _VERIFIED.add(identity)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    schema: T.StructType,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a database table over JDBC, split into parallel range reads.

    With ``partition_column`` and bounds, Spark issues ``num_partitions``
    range queries so no single task pulls the whole table. Columns are cast to
    the declared schema (source ``int4`` ids widen to ``bigint``, ``time``
    arrives as text).
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 1))
        )
    df = reader.load()
    problems = [p for p in schema_differences(df.schema, schema) if "missing" in p]
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class SourceFolder:
    """A folder holding one Parquet file (or directory) per source table.

    ``table(name)`` reads ``<folder>/<name>.parquet`` with the declared schema
    of that source.
    """

    def __init__(self, spark: SparkSession, folder: str, strict: bool = True):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.strict = strict

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_parquet(self.spark, self.path(name), schemas.SOURCES[name], self.strict)


def source_table_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole flight booking source, read with its declared schema.

    Every stored row comes back as stored (repeats stay repeated, nothing is
    trimmed, cast or filtered); a file whose columns disagree with the
    declaration fails the read.
    """
    return SourceFolder(spark, source_dir).table("flight_bookings")
