"""Prepare a corpus for training: filter, deduplicate, decontaminate, pseudonymise, encode.

Every stage takes the session, the documents that the stage before kept, and
the folder of the source tables. ``run`` stores each stage's result in the
session's checkpoint folder and reads it again, so a lost executor or a later
stage never repeats an earlier one.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import byte_bpe, decontaminate, near_duplicates, pseudonyms, toxicity
from starmart.session import fresh_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that are likelier clean than toxic, judged by all labelled ones."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = toxicity.fit(toxicity.labelled_sample(docs, labels, "toxic"))
    return docs.where(toxicity.toxicity(F.col("text"), model, docs) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest doc_id."""
    groups = near_duplicates.near_duplicates(docs, words=5, percent=80)
    return docs.join(groups.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that don't hold most of a benchmark item."""
    leaks = decontaminate.leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def pseudonymise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by pseudonyms.

    Set ``spark.starmart.pseudonymKey`` to link equal values across runs;
    otherwise each run draws a key of its own, which nobody can undo later.
    """
    changed = pseudonyms.pseudonymise(docs, spark.conf.get("spark.starmart.pseudonymKey", None) or secrets.token_hex(32))
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return byte_bpe.encode(docs, byte_bpe.read_ranks(spark, byte_bpe.ranks_path()))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pseudonyms", pseudonymise),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the token ids of those that remain."""
    docs, stored = spark.read.parquet(f"{folder}/documents.parquet"), fresh_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{stored}/{name}")
        docs = spark.read.parquet(f"{stored}/{name}")
    return docs
