"""Where jobs keep their intermediate and published tables.

A cluster names one shared folder for reliable state in
``spark.checkpoint.dir``; jobs that need to cut lineage or store a table
without an explicit root use a fresh sub-folder of it. Only a local session
with no such setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or a folder set with
    ``SparkContext.setCheckpointDir``). A local-mode session without one gets a
    new temporary folder, which is then also installed as its checkpoint
    folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one job run."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written to a new table under the shared root and read from there.

    Cuts lineage as a checkpoint does, in compressed columns: a table of
    numbers takes about a third of a checkpoint's space.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
