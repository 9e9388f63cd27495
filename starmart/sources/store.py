"""A folder of versioned Parquet tables with atomic publishing.

Plain Parquet has no MERGE, DELETE or transactional overwrite, and
overwriting a path that the same job is reading destroys the input. The store
therefore never overwrites: each write goes to a new version folder
``<root>/<table>/v000042`` and the table's current version is the highest
numbered folder that is published (it holds a ``_PUBLISHED`` marker, created
after Spark committed the write and the caller validated it). A write that
fails or is refused leaves no published folder, so readers keep seeing the
previous version, and an upsert can read version n while writing n + 1.

A table can be stored in parts, such as the months of a fact. Each part is a
folder of its own, and the marker lists the folders that make up the version.
So a new version may write a few parts and share all others with the version
before it, and going back to an old version writes no data at all. The marker
also holds what the caller notes about the version (``record``).

A single writer per table is assumed. Old versions are kept; removing them
is left to the operator's retention policy, which must spare folders that a
later version still lists.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSION_DIGITS = 6
_MARKER = "_PUBLISHED"
_PART = "_part"


class TableStore:
    """Versioned tables under one root folder (local, HDFS or object store)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())
        # Written versions that are not published yet: their folder and record.
        self._candidates: dict[tuple[str, int], tuple[str, dict]] = {}

    # -- listing -----------------------------------------------------------------

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _folders(self, name: str) -> list[tuple[int, str, bool]]:
        """(version, folder name, committed) for every version folder of a table."""
        folder = self._Path(self.table_path(name))
        if not self._fs.exists(folder):
            return []
        out = []
        for status in self._fs.listStatus(folder):
            base = status.getPath().getName()
            number = base[1:].split("_", 1)[0]
            if status.isDirectory() and base.startswith("v") and number.isdigit():
                committed = self._fs.exists(self._Path(status.getPath(), _MARKER))
                out.append((int(number), base, committed))
        return sorted(out)

    def versions(self, name: str) -> list[int]:
        """Published version numbers of a table, ascending."""
        return sorted({v for v, _, ok in self._folders(name) if ok})

    def exists(self, name: str, before: int | None = None) -> bool:
        """Whether a table has a published version (below ``before`` if given)."""
        return self._current(name, before) is not None

    def _current(self, name: str, before: int | None = None) -> str | None:
        """Folder name of the latest published version (below ``before`` if given)."""
        found = [base for v, base, ok in self._folders(name) if ok and (before is None or v < before)]
        return found[-1] if found else None

    def record(self, name: str, before: int | None = None) -> dict:
        """What was noted when the current version (or the one below ``before``) was published."""
        base = self._current(name, before)
        if base is None:
            return {}
        stream = self._fs.open(self._Path(f"{self.table_path(name)}/{base}/{_MARKER}"))
        try:
            text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return {"folders": {"": base}} | json.loads(text or "{}")

    # -- reading -----------------------------------------------------------------

    def read(
        self,
        name: str,
        schema: T.StructType | None = None,
        before: int | None = None,
        parts: Collection[int] | None = None,
    ) -> DataFrame:
        """The current content of a table (optionally as it was before a version).

        ``parts`` limits a table stored in parts to some of them.
        """
        record = self.record(name, before)
        if not record:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return self._read(name, record, schema, parts)

    def _read(self, name: str, record: dict, schema: T.StructType | None, parts: Collection[int] | None = None) -> DataFrame:
        wanted = None if parts is None else {str(part) for part in parts}
        folders = [f for part, f in record["folders"].items() if wanted is None or part == "" or part in wanted]
        if not folders:  # a table in parts without any row
            return self.spark.createDataFrame([], schema or T.StructType.fromJson(record["schema"]))
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        df = reader.parquet(*[f"{self.table_path(name)}/{folder}" for folder in folders])
        return df.select(*schema.fieldNames()) if schema is not None else df

    def read_or_empty(self, name: str, schema: T.StructType) -> DataFrame:
        if self.exists(name):
            return self.read(name, schema)
        return self.spark.createDataFrame([], schema)

    # -- writing -----------------------------------------------------------------

    def _new_folder(self, name: str, version: int | None) -> tuple[int, str | None]:
        """Number and unused folder name of the next version; no folder if ``version`` is already published."""
        folders = self._folders(name)
        if version is None:
            version = folders[-1][0] + 1 if folders else 1
        elif any(v == version and ok for v, _, ok in folders):
            return version, None
        base = f"v{version:0{_VERSION_DIGITS}d}"
        if any(existing == base for _, existing, _ in folders):
            base = f"{base}_{uuid.uuid4().hex[:8]}"
        return version, base

    def write(self, name: str, df: DataFrame, version: int | None = None, publish: bool = True) -> int:
        """Write ``df`` as a new version and publish it; returns the version number.

        With an explicit ``version`` (for example a stream's batch id) the write
        is repeatable: if that version is already published nothing is written,
        and an abandoned attempt is left in place while a new folder is used.
        Nothing is ever overwritten or deleted. With ``publish=False`` the
        version stays invisible until ``publish`` is called, so it can be
        validated first (``read_candidate``).
        """
        version, base = self._new_folder(name, version)
        if base is None:
            return version
        df.write.mode("errorifexists").option("compression", "zstd").parquet(f"{self.table_path(name)}/{base}")
        return self._written(name, version, base, {"folders": {"": base}}, publish)

    def write_parts(
        self,
        name: str,
        df: DataFrame,
        part: Column,
        replaces: Collection[int] | None = None,
        version: int | None = None,
        publish: bool = True,
        in_place: DataFrame | None = None,
        restore: Callable[[DataFrame], DataFrame] | None = None,
    ) -> int:
        """Write ``df`` split by the integer ``part``, as ``write`` does otherwise.

        With ``replaces`` the new version keeps all other parts of the version
        before it, without reading or copying them. The rows are dealt to tasks
        by part, where adaptive execution splits large parts and joins small
        ones, so a part consists of few files. Rows of ``in_place`` are written
        too, by the tasks that read them: they should already lie by part.
        ``restore`` gives the dealt rows their final columns, so that ``df`` can
        hold them in a form that takes less space in the shuffle.
        """
        version, base = self._new_folder(name, version)
        if base is None:
            return version
        folders: dict[str, str] = {}
        if replaces is not None:
            gone = {str(p) for p in replaces}
            folders = {p: f for p, f in self.record(name, version)["folders"].items() if p not in gone}
        path = f"{self.table_path(name)}/{base}"
        rows = df.withColumn(_PART, part).hint("rebalance", F.col(_PART))
        if restore is not None:
            rows = restore(rows)
        if in_place is not None:
            rows = in_place.withColumn(_PART, part).unionByName(rows)
        rows.write.mode("errorifexists").option("compression", "zstd").partitionBy(_PART).parquet(path)
        for status in self._fs.listStatus(self._Path(path)):
            folder = status.getPath().getName()
            if folder.startswith(f"{_PART}="):
                folders[folder.split("=", 1)[1]] = f"{base}/{folder}"
        return self._written(name, version, base, {"folders": folders, "schema": rows.drop(_PART).schema.jsonValue()}, publish)

    def restore(self, name: str, version: int) -> int:
        """Publish a new version with the content and record of an older one, without copying data."""
        record = self.record(name, version + 1)
        now, base = self._new_folder(name, None)
        self._fs.mkdirs(self._Path(f"{self.table_path(name)}/{base}"))
        return self._written(name, now, base, record, True)

    def _written(self, name: str, version: int, base: str, record: dict, publish: bool) -> int:
        self._candidates[name, version] = (base, record)
        if publish:
            self.publish(name, version)
        return version

    def read_candidate(self, name: str, version: int, schema: T.StructType | None = None) -> DataFrame:
        """A written but not yet published version, for validation."""
        return self._read(name, self._candidates[name, version][1], schema)

    def publish(self, name: str, version: int, **notes: object) -> None:
        """Make a written version the table's current one (one small file create), noting ``notes`` in its record."""
        base, record = self._candidates[name, version]
        marker = self._Path(f"{self.table_path(name)}/{base}/{_MARKER}")
        # Written under another name first, so that a marker is never seen half written.
        draft = self._Path(f"{self.table_path(name)}/{base}/_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(draft, False)
        stream.write(bytearray(json.dumps(record | notes).encode()))
        stream.close()
        if not self._fs.rename(draft, marker):
            raise OSError(f"{marker} could not be created")

    # -- tables that only grow -----------------------------------------------------

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to a table that is never rewritten.

        Nothing is read, and every call writes a folder of its own, so calls
        that run at the same time lose no row.
        """
        df.coalesce(1).write.mode("errorifexists").parquet(f"{self.table_path(name)}/rows-{uuid.uuid4().hex}")

    def read_appended(self, name: str, schema: T.StructType) -> DataFrame:
        """All rows of a table filled by ``append``."""
        files = self._fs.globStatus(self._Path(f"{self.table_path(name)}/rows-*/part-*"))
        if not files:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f.getPath().toString() for f in files])
