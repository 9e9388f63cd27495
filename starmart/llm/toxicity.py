"""Toxicity of documents: a linear classifier over character n-grams.

Each n-gram that a text holds counts once, scaled by the log ratio of how often
toxic and other texts hold it (naive Bayes); a logistic regression is fitted to
the scaled features. Ratios of n-grams that few texts hold are drawn towards
zero, and the n-grams with the surest ratios are used.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from .text import _BYTE, _LOWER, mix, slices

#: N-gram lengths in bytes, buckets they are hashed to, and most features used.
LENGTHS, BUCKETS, FEATURES = (4, 5, 6), 1 << 20, 4096

#: Texts that must hold an n-gram, and made-up texts of each label that hold it as often as all texts do.
LEAST, PRIOR = 4, 50

#: Most labelled texts that the model is fitted on.
SAMPLE = 20_000


class Model(NamedTuple):
    """``place`` maps each bucket to a feature, or to the last one, which weighs nothing."""

    place: np.ndarray
    weights: np.ndarray
    base: float


def _buckets(data: np.ndarray) -> Iterator[np.ndarray]:
    """For each n-gram length, the bucket of every n-gram, by its first byte."""
    values = _BYTE[_LOWER[data]]
    for n in LENGTHS:
        gram = np.full(max(0, len(values) - n + 1), n, np.uint64)
        for i in range(n):
            gram = gram * np.uint64(0x9E3779B97F4A7C15) + values[i : i + len(gram)]
        yield (mix(gram) >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int32)


def _held(column: pa.Array, place: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """Distinct buckets (or, given their places, features) that each text of a column holds."""
    for a, b, data, offsets in slices(column):
        grams = [g if place is None else place[g] for g in _buckets(data)]
        if place is not None:  # few n-grams are features: find them for the whole slice at once
            found = [np.flatnonzero(g < FEATURES) for g in grams]
            bounds = [np.searchsorted(f, offsets) for f in found]
            ends = [np.searchsorted(f, offsets - n + 1) for f, n in zip(found, LENGTHS)]
        for row in range(b - a):
            if place is None:
                parts = [g[offsets[row] : max(offsets[row], offsets[row + 1] - n + 1)] for g, n in zip(grams, LENGTHS)]
            else:
                parts = [g[f[s[row] : max(s[row], e[row + 1])]] for g, f, s, e in zip(grams, found, bounds, ends)]
            yield np.unique(np.concatenate(parts))


def _counts(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Texts of each label (other, toxic) that hold each bucket, summed on the executors; and all texts of each label."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((BUCKETS + 1, 2), np.int64)
        for batch in batches:
            for label, own in zip(batch.column(1).to_pylist(), _held(batch.column(0))):
                held[own, label] += 1
                held[BUCKETS, label] += 1
        used = np.flatnonzero(held.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used, 0]), pa.array(held[used, 1])], ["bucket", "other", "toxic"])

    rows = labelled.select("text", "label").mapInArrow(work, "bucket long, other long, toxic long").groupBy("bucket").agg(
        F.sum("other").alias("other"), F.sum("toxic").alias("toxic")).where(f"other + toxic >= {LEAST} or bucket = {BUCKETS}").toArrow()
    held = np.zeros((BUCKETS + 1, 2))
    held[rows["bucket"].to_numpy()] = np.stack([rows["other"].to_numpy(), rows["toxic"].to_numpy()], axis=1)
    return held[:-1], held[-1]


def fit(labelled: DataFrame) -> Model:
    """Fit on rows of ``text`` and ``label`` (0 or 1), at most about SAMPLE of them.

    Without texts of both labels, every text gets the share of label 1 (0 if
    there are none at all).
    """
    held, texts = _counts(labelled)
    place = np.full(BUCKETS, FEATURES, np.int32)
    if not texts.all():
        return Model(place, np.zeros(FEATURES + 1), 20.0 if texts[1] else -20.0)
    usual = (held.sum(axis=1, keepdims=True) + 1) / (texts.sum() + 1)
    share = (held + PRIOR * usual) / (texts + PRIOR)
    ratio = np.where(held.any(axis=1), np.log(share[:, 1] / share[:, 0]), 0)
    spread = np.sqrt(1 / (held[:, 0] + 0.5) + 1 / (held[:, 1] + 0.5))
    best = np.argsort(-np.abs(ratio) / spread, kind="stable")[:FEATURES]
    place[best] = np.arange(len(best))

    @pandas_udf("array<int>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([f.tolist() for f in _held(pa.array(texts, pa.string()), place)])

    rows = labelled.select(features("text").alias("held"), "label").toArrow().combine_chunks()
    label = rows["label"].to_numpy().astype(float)
    lists = rows["held"].combine_chunks()
    own, text = lists.flatten().to_numpy(), np.repeat(np.arange(len(label)), lists.value_lengths().to_numpy())
    value = ratio[best]  # a feature counts as much as it tells the labels apart
    weights, moment, speed = (np.zeros(len(best) + 1) for _ in range(3))
    weights[-1] = np.log(texts[1] / texts[0])
    for step in range(1, 301):  # Adam on the whole sample
        total = np.bincount(text, (weights[:-1] * value)[own], len(label)) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(total, -30, 30))) - label
        slope = np.append(np.bincount(own, error[text], len(best)) * value, error.sum()) / len(label) + 1e-4 * weights
        moment, speed = 0.9 * moment + 0.1 * slope, 0.99 * speed + 0.01 * slope**2
        weights -= 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-8)
    full = np.zeros(FEATURES + 1)
    full[: len(best)] = weights[:-1] * ratio[best]
    return Model(place, full, float(weights[-1]))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """``text`` and ``label`` of at most SAMPLE labelled documents, chosen by a hash of their doc_id.

    Rows without doc_id or label are passed over. The chosen ids are few by
    construction, so they are sent to the documents, not the other way round.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
        .select("doc_id", F.col(label).alias("label")).orderBy(F.xxhash64("doc_id"), "label").limit(SAMPLE)
    )
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "label")


def toxicity(text: Column, model: Model, docs: DataFrame) -> Column:
    """Probability that a text is toxic; NULL counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        place, weights, base = shared.value
        sums = np.array([weights[own].sum() for own in _held(pa.array(texts, pa.string()), place)]) + base
        return pd.Series(1 / (1 + np.exp(-np.clip(sums, -30, 30))))

    return score(text)
