"""The operators applied to a folder of corpus tables.

Each function takes the session and the folder that holds ``documents``,
``pages``, ``benchmark`` and ``labels`` as Parquet, and returns one row for
each document, page or match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import byte_bpe, decontaminate, importance_resampling, language, near_duplicates, pseudonyms, quality, substring_dedup, suffix_tree, toxicity, url_filter

#: Hosts and folders that the crawl takes or leaves.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]

#: Key of the pseudonyms; a production run sets its own secret as spark.starmart.pseudonymKey.
PSEUDONYM_KEY = "corpus"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _part(parts: int) -> Column:
    """Remainder by which documents are held out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms."""
    key = spark.conf.get("spark.starmart.pseudonymKey", PSEUDONYM_KEY)
    return pseudonyms.pseudonymise(_table(spark, folder, "documents"), key)


def _scored(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    return docs.select("doc_id", F.coalesce(_part(5) == 0, F.lit(False)).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels").where(_part(5) != 0)
    model = quality.fit(toxicity.labelled_sample(docs, labels, "quality"))
    return _scored(docs, quality.quality(F.col("text"), model, docs), 0.3)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels").where(_part(5) != 0)
    model = toxicity.fit(toxicity.labelled_sample(docs, labels, "toxic"))
    return _scored(docs, toxicity.toxicity(F.col("text"), model, docs), 0.5)


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many repeat earlier documents, and a digest of the rest."""
    out = substring_dedup.remove_repeats(_table(spark, folder, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document by 85% alike sets of three-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), words=3, percent=85)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them."""
    held_out = F.coalesce(_part(7) == 2, F.lit(False))
    docs = _table(spark, folder, "documents")
    scored = suffix_tree.score(docs.select("doc_id", "text", (~held_out).alias("training")))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the token ids and the decoded bytes of every document."""
    ranks = byte_bpe.read_ranks(spark, byte_bpe.ranks_path())
    out = byte_bpe.decode(byte_bpe.encode(_table(spark, folder, "documents"), ranks), ranks)
    ids = F.concat_ws(",", F.col("tokens").cast("array<string>"))
    return out.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold most of a benchmark item, with the share they hold."""
    return decontaminate.leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of those with a known one."""
    held_out = F.coalesce(_part(4) == 2, F.lit(False))
    docs = _table(spark, folder, "documents")
    model = language.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language(F.col("text"), model, docs).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by their likeness to the benchmark's texts."""
    return importance_resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
