"""Quality of documents: gradient-boosted trees over text statistics.

The statistics describe form, not content: lengths, shares of kinds of
characters, and how much words and lines repeat. Trees are grown on histograms
of binned statistics and flattened into arrays, so a batch of documents is
scored by a few numpy steps for each tree.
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

from .text import slices, word_hashes

STATISTICS = (
    "bytes", "words", "word_length", "distinct_words", "top_word", "repeated_next",
    "upper", "lower", "digits", "marks", "symbols", "lines", "beyond_ascii",
)

#: Trees, their depth, bins of a statistic, and step size.
TREES, DEPTH, BINS, RATE = 60, 4, 32, 0.2


class Trees(NamedTuple):
    """Complete trees in level order: node k has the children 2k+1 and 2k+2."""

    edges: np.ndarray  # bin edges of each statistic
    feature: np.ndarray  # trees x inner nodes
    cut: np.ndarray  # largest bin that goes left
    leaf: np.ndarray  # trees x leaves
    base: float


def statistics(column: pa.Array) -> np.ndarray:
    """One row of STATISTICS for each text."""
    kinds = np.full(256, 4)
    kinds[65:91], kinds[97:123], kinds[48:58], kinds[128:] = 0, 1, 2, 6
    kinds[[33, 34, 39, 40, 41, 44, 45, 46, 58, 59, 63]] = 3
    kinds[10], kinds[[9, 11, 12, 13, 32]] = 5, 7
    out: list[np.ndarray] = []
    for a, b, data, offsets in slices(column):
        hashes, first = word_hashes(data, offsets)
        kind = kinds[data].astype(np.uint8)
        for row in range(b - a):
            own = hashes[first[row] : first[row + 1]]
            size = max(1, int(offsets[row + 1] - offsets[row]))
            shares = np.bincount(kind[offsets[row] : offsets[row + 1]], minlength=8) / size
            _, counts = np.unique(own, return_counts=True)
            n = max(1, len(own))
            out.append(np.array([
                size, n, (size - shares[7] * size) / n, len(counts) / n, counts.max(initial=0) / n, (own[1:] == own[:-1]).sum() / n,
                shares[0], shares[1], shares[2], shares[3], shares[4], shares[5] * size / n, shares[6],
            ]))
    return np.array(out).reshape(-1, len(STATISTICS))


def _leaf(binned: np.ndarray, feature: np.ndarray, cut: np.ndarray, depth: int) -> np.ndarray:
    """Node of each row after ``depth`` steps down a tree."""
    node, rows = np.zeros(len(binned), np.int64), np.arange(len(binned))
    for _ in range(depth):
        node = 2 * node + 1 + (binned[rows, feature[node]] > cut[node])
    return node


def _binned(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.stack([np.searchsorted(edges[k], values[:, k]) for k in range(values.shape[1])], axis=1)


def grow(values: np.ndarray, label: np.ndarray) -> Trees:
    """Fit to rows of statistics and labels (0 or 1). Few rows, or one label, give the share of label 1."""
    inner, width = 2**DEPTH - 1, len(STATISTICS)
    share = (label.sum() + 0.5) / (len(label) + 1)
    base = float(np.log(share / (1 - share)))
    edges = np.quantile(values, np.arange(1, BINS) / BINS, axis=0).T if len(values) else np.zeros((width, BINS - 1))
    binned = _binned(values, edges)
    feature, cut, leaf = np.zeros((TREES, inner), int), np.full((TREES, inner), BINS), np.zeros((TREES, inner + 1))
    score = np.full(len(label), base)
    for tree in range(TREES if len(values) else 0):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = label - chance, chance * (1 - chance)
        for level in range(DEPTH):
            node = _leaf(binned, feature[tree], cut[tree], level) - (2**level - 1)
            sums = np.zeros((2, 2**level, width, BINS))
            for k in range(width):
                place = node * BINS + binned[:, k]
                for s, weight in zip(sums, (slope, bend)):
                    s[:, k] = np.bincount(place, weight, 2**level * BINS).reshape(-1, BINS)
            left = sums.cumsum(axis=3)
            right = left[..., -1:] - left
            worth = lambda part: part[0] ** 2 / (part[1] + 1)
            gain = worth(left) + worth(right) - worth(left[..., -1:])
            gain[(left[1] < 1) | (right[1] < 1)] = 0
            best = gain.reshape(2**level, -1).argmax(axis=1)
            split = gain.reshape(2**level, -1).max(axis=1) > 1e-9
            at = slice(2**level - 1, 2 ** (level + 1) - 1)
            feature[tree, at], cut[tree, at] = best // BINS, np.where(split, best % BINS, BINS)
        end = _leaf(binned, feature[tree], cut[tree], DEPTH) - inner
        leaf[tree] = RATE * np.bincount(end, slope, inner + 1) / (np.bincount(end, bend, inner + 1) + 1)
        score += leaf[tree, end]
    return Trees(edges, feature, cut, leaf, base)


def fit(labelled: DataFrame) -> Trees:
    """Fit on rows of ``text`` and ``label``, a bounded sample: only its statistics reach the driver."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = statistics(batch.column(0))
            yield pa.RecordBatch.from_arrays([batch.column(1), *map(pa.array, values.T)], ["label", *STATISTICS])

    schema = "label int, " + ", ".join(f"{name} double" for name in STATISTICS)
    rows = labelled.select("text", F.col("label").cast("int")).mapInArrow(work, schema).toArrow().to_pandas().sort_values([*STATISTICS, "label"])
    return grow(rows[list(STATISTICS)].to_numpy(float), rows["label"].to_numpy(float))


def quality(text: Column, trees: Trees, docs: DataFrame) -> Column:
    """Probability that a text is of good quality; NULL counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        model = shared.value
        binned = _binned(statistics(pa.array(texts, pa.string())), model.edges)
        total = np.full(len(binned), model.base)
        for feature, cut, leaf in zip(model.feature, model.cut, model.leaf):
            total += leaf[_leaf(binned, feature, cut, DEPTH) - len(feature)]
        return pd.Series(1 / (1 + np.exp(-total)))

    return score(text)
