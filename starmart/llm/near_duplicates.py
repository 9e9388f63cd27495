"""Near-duplicate documents by circulant MinHash and exact verification.

A document is the set of its word shingles. Two fixed permutations of the
64-bit integers give all signature coordinates: the first scatters the set, and
the second ranks it after a different circular shift for each coordinate.
Coordinates are joined in bands; documents that share a band are compared on
their full sets, and documents joined by such links form one group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ..session import shared_root
from .components import connected_components
from .text import mix, runs, slices, text_bytes, word_hashes

#: Bands of coordinates: documents 85% alike share a band with probability 1 - 1e-5, and 80% alike 1 - 7e-4.
#: Documents 40% alike, as those with a common passage are, share one in 10% of cases.
BANDS, ROWS = 24, 6

#: Most texts that have a rare shingle, and most rare shingles listed for a text. They change the work, not the result.
RARE, LISTED = 256, 64

_SHIFT = np.uint64(0xD1342543DE82EF95)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles; a shorter text is one shingle, an empty one has none."""
    hashes, first = word_hashes(data, offsets, lower=True)
    shingles = runs(hashes, words)
    out = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= words:
            out.append(np.unique(shingles[a : b - words + 1]))
        else:
            out.append(runs(hashes[a:b], b - a, b - a + 1) if b > a else hashes[:0])
    return out


def minhash(sets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Circulant MinHash of sets laid end to end: a row of BANDS * ROWS coordinates for each set."""
    scattered, shifts = mix(sets ^ _SHIFT), np.arange(BANDS * ROWS, dtype=np.uint64) * _SHIFT
    return np.stack([np.minimum.reduceat(mix(scattered + shift), starts) for shift in shifts], axis=1)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Set size, 128-bit set hash and band hashes of every document (columns ``doc_id`` and ``text``)."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in slices(batch.column(1)):
                sets = shingle_sets(data, offsets, words)
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                low, high = np.zeros(b - a, np.uint64), np.zeros(b - a, np.uint64)
                bands = np.zeros((b - a, BANDS), np.uint64)
                if len(full):
                    joined, starts = np.concatenate(sets), np.cumsum(sizes[full]) - sizes[full]
                    low[full], high[full] = np.add.reduceat(mix(joined), starts), np.add.reduceat(mix(~joined), starts)
                    signature = minhash(joined, starts).reshape(len(full), BANDS, ROWS)
                    for row in range(ROWS):
                        bands[full] = mix(bands[full] + signature[:, :, row] + np.arange(BANDS, dtype=np.uint64))
                ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(sizes, pa.int64()), pa.array(low.view(np.int64)), pa.array(high.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(bands[full].ravel().view(np.int64)))],
                    ["doc_id", "n_shingles", "low", "high", "bands"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        work, "doc_id long, n_shingles long, low long, high long, bands array<long>"
    )


def alike(words: int, percent: int):
    """Column function: whether two texts' full shingle sets are at least ``percent`` alike."""
    @pandas_udf("boolean")
    def judge(one: pd.Series, other: pd.Series) -> pd.Series:
        codes, texts = pd.factorize(pd.concat([one, other], ignore_index=True))
        data, offsets = text_bytes(pa.array(texts, pa.large_string()))
        sets = shingle_sets(data[offsets[0] : offsets[-1]], offsets - offsets[0], words)
        sizes = np.array([len(s) for s in sets])
        own, others = codes[: len(one)], codes[len(one) :]
        out = np.zeros(len(one), bool)
        order = np.argsort(others, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(others[order])) + 1):
            if len(rows) and sizes[others[rows[0]]]:  # all rows that share their second text
                last = sets[others[rows[0]]]
                joined = np.concatenate([sets[k] for k in own[rows]])
                shared = np.append(0, np.cumsum(last[np.minimum(np.searchsorted(last, joined), len(last) - 1)] == joined))
                both = np.diff(shared[np.append(0, np.cumsum(sizes[own[rows]]))])
                out[rows] = (both > 0) & (100 * both >= percent * (sizes[own[rows]] + len(last) - both))
        return pd.Series(out)

    return judge


def _banded(sets: DataFrame) -> DataFrame:
    """Members of every band that several sets share (columns ``first``, ``n_shingles`` and ``bands``).

    The first member of a band is the one that shares its bands with the most
    sets: in a group of edited copies, the text that most others are close to.
    ``key`` orders the others at random, and ``place`` is about how many come
    before one. It follows from the key and the band's size, so even a band
    that most documents share is never sorted in one task.
    """
    members = sets.select(F.col("first").alias("doc_id"), "n_shingles", F.xxhash64("first").alias("key"), F.explode("bands").alias("band"))
    shared = members.join(members.groupBy("band").agg(F.count("*").alias("members")).where("members > 1"), "band").checkpoint()
    central = shared.groupBy("doc_id").agg(F.sum("members").alias("met"))
    heads = shared.join(central, "doc_id").groupBy("band").agg(F.max(F.struct("met", "key")).getField("key").alias("head"))
    place = F.greatest(F.lit(1.0), (F.col("key") / F.lit(2.0**64) + 0.5) * F.col("members"))
    leads = F.col("key") == F.col("head")
    return shared.join(heads, "band").select(
        "band", "doc_id", "n_shingles", F.when(leads, F.lit(-(2**63))).otherwise(F.col("key")).alias("key"), F.when(leads, 0.0).otherwise(place).alias("place"))


def _overlaps(texts: DataFrame, words: int) -> DataFrame:
    """What each of the given texts can share with the others (columns ``doc_id`` and ``text``).

    ``common`` counts its shingles that more than RARE of the texts have.
    ``rare`` lists those that fewer, but at least two, have; ``shareable``
    counts both. A list of over LISTED shingles is NULL.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in slices(batch.column(1)):
                sets = shingle_sets(data, offsets, words)
                rows = np.repeat(np.arange(a, b), [len(s) for s in sets])
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(np.concatenate(sets).view(np.int64))], ["doc_id", "shingle"])

    shingles = texts.select("doc_id", "text").mapInArrow(work, "doc_id long, shingle long").checkpoint()
    seldom = shingles.groupBy("shingle").agg(F.count("*").alias("n")).where(F.col("n") <= RARE)
    found = shingles.join(seldom, "shingle", "left").groupBy("doc_id").agg(
        F.count_if(F.col("n").isNull()).alias("common"), F.collect_list(F.when(F.col("n") > 1, F.col("shingle"))).alias("rare"))
    return found.select("doc_id", "common", (F.col("common") + F.size("rare")).alias("shareable"), F.when(F.size("rare") <= LISTED, F.col("rare")).alias("rare"))


def _linkable(percent: int) -> Column:
    """Whether two members of a band may be alike enough, by the most that they can share."""
    def enough(shared: Column) -> Column:
        return (100 + percent) * shared >= percent * (F.col("n_shingles") + F.col("other.n_shingles"))

    both = F.size(F.array_intersect("rare", "other.rare"))
    return enough(F.least("shareable", "other.shareable")) & F.coalesce(enough(F.least("common", "other.common") + F.when(F.col("rare").isNotNull() & F.col("other.rare").isNotNull(), both)), F.lit(True))


def _apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members, with their groups, of the bands that hold more than one group."""
    grouped = members.drop("component").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    bands = grouped.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return grouped.join(bands, "band", "left_semi").checkpoint()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are at least ``percent`` alike, directly or through others.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id
    of the group) and ``kept`` (whether it is this document's own) for every
    row. Letters A-Z count as lower case. A text with fewer words than a
    shingle is one shingle; NULL, empty or blank texts have none and stay
    alone. A row without doc_id is never linked and is kept. Rows that repeat a
    doc_id count as one document. Other columns are ignored.

    Equal sets are collapsed before anything is compared. The members of a
    band are first compared with its most central one, which joins most edited
    copies of a text. Those still apart are compared with 16 members, then
    with 16 times as many in each round, until no pair is left. Pairs are left
    out if a chain of links already joins them, or if they can't share enough:
    the shingles that many texts have count in full, and the rare ones, such as
    a copy's edits, only where both texts have them. This bound is exact, so
    every link between texts that share a band is found.
    """
    shared_root(docs.sparkSession)
    signed = signatures(docs, words).checkpoint()
    sets = signed.where("n_shingles > 0 and doc_id is not null").groupBy("low", "high").agg(
        F.min("doc_id").alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")).checkpoint()
    shared = _banded(sets).checkpoint()
    texts = docs.where("text is not null").select(F.col("doc_id").cast("long"), "text").join(shared.select("doc_id").distinct(), "doc_id", "left_semi").checkpoint()

    judge = alike(words, percent)

    def links(left: DataFrame, leaders: int) -> DataFrame:
        ahead = left.where(F.col("place") < leaders).select("band", F.struct(*(c for c in left.columns if c != "band")).alias("other"))
        return (
            left.join(ahead, "band").where("key > other.key and component <> other.component").where(_linkable(percent))
            .select(F.col("doc_id").alias("a"), F.col("other.doc_id").alias("b")).distinct()
            .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("one")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("two")), "b")
            .where(judge("one", "two")).select("a", "b").checkpoint()
        )

    unknown = {"component": F.col("doc_id"), "common": F.col("n_shingles"), "shareable": F.col("n_shingles"), "rare": F.lit(None).cast("array<long>")}
    groups = connected_components(links(shared.withColumns(unknown), 1)).checkpoint()
    left, leaders = _apart(shared.where("place >= 1"), groups), 16
    if not left.isEmpty():
        known = _overlaps(texts.join(left.select("doc_id").distinct(), "doc_id", "left_semi"), words)
        left = _apart(left.join(known, "doc_id").where((F.col("shareable") * 100) >= percent * F.col("n_shingles")), groups)
    while not left.isEmpty():
        groups = connected_components(links(left, leaders).union(groups)).checkpoint()
        left, leaders = _apart(left.where(F.col("place") >= leaders), groups), leaders * 16
    firsts = sets.join(groups, sets["first"] == groups["node"], "left").select("low", "high", F.coalesce("component", "first").alias("group"))
    return (
        signed.join(firsts, ["low", "high"], "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("group", "doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
