"""Fingerprints that keep edit distance, from random walks over characters.

A walk reads a text from one end. At each step it notes the character it
stands on, and a random bit, fixed for the step and the character, decides
whether it moves on. Walks over two texts that differ by an edit soon fall
into step again, so the edit distance of the texts shows as a Hamming distance
of the notes. Every text is walked from its start and from its end, so what
follows a long replaced passage is still met in step, from the other side.

The fingerprint samples both walks evenly: at every step in a short text, and
at every 2nd, 4th, 8th and so on in longer ones. The steps of a longer text
are among those of a shorter one, so texts of any lengths can be compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType

from ..session import shared_root
from .components import connected_components
from .near_duplicates import _apart, _banded
from .text import mix

#: Sampled notes of each of the two walks, a byte each; 0 stands for steps after the end.
#: A multiple of 64, the steps between two looks at which walks have ended.
NOTES = 192

#: Notes in each band of the candidate search; unrelated texts rarely share so many.
BAND = 8

#: Characters that walk together; more make fewer, larger numpy steps.
TOGETHER = 8_000_000


def strides(sizes: np.ndarray) -> np.ndarray:
    """Binary logarithm of the steps between two notes, for texts of so many characters.

    A walk takes two steps for a character on average; six standard deviations
    are added, so that the notes reach the end.
    """
    steps = 2 * sizes + 6 * np.sqrt(2 * sizes)
    return np.ceil(np.log2(np.maximum(1, steps / NOTES))).astype(np.int64)


def walk(texts: list[str]) -> list[str]:
    """Fingerprints of a few texts, which all walk at once, longest first.

    A fingerprint is the stride, the notes from the start and those from the
    end, in hexadecimal digits.
    """
    letters = np.frombuffer("".join(["\0", *(text + "\0" for text in texts)]).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.array([len(text) for text in texts], np.int64)
    ends = np.cumsum(sizes + 1)
    kinds = (mix(letters.astype(np.uint64)) % np.uint64(255)).astype(np.uint8) + np.uint8(1)
    kinds[0] = kinds[ends] = 0
    kinds = np.concatenate([kinds, kinds[::-1]])  # a walk from the end runs forward in the mirrored half
    order = np.argsort(-np.repeat(sizes, 2), kind="stable")
    at = np.stack([ends - sizes, len(kinds) - ends], axis=1).ravel()[order]
    stride = np.repeat(strides(sizes), 2)[order]
    notes, walking, step, moves = np.zeros((len(order), NOTES), np.uint8), len(order), 0, _moves(0)
    sampled = [int(np.searchsorted(-stride, -k)) for k in range(int(stride.max(initial=0)) + 1)]  # first walk of each stride or a smaller one
    while walking:
        here = kinds[at[:walking]]
        noting = sampled[min(len(sampled), (step & -step).bit_length()) - 1] if step else 0
        if noting < walking:
            notes[np.arange(noting, walking), step >> stride[noting:walking]] = here[noting:]
        at[:walking] += moves[step & 4095][here]
        step += 1
        if not step & 4095:
            moves = _moves(step)
        if not step & 63:
            going = np.flatnonzero((kinds[at[:walking]] > 0) & (step >> stride[:walking] < NOTES))
            walking = int(going[-1]) + 1 if len(going) else 0
    out = np.empty((len(order), NOTES), np.uint8)
    out[order] = notes
    return [f"{stride:02x}{row.tobytes().hex()}" for stride, row in zip(strides(sizes).tolist(), out.reshape(len(texts), 2 * NOTES))]


def _moves(step: int) -> np.ndarray:
    """Random bits of 4096 steps for each kind of character; the end never moves."""
    seeds = mix(np.arange(4096, dtype=np.uint64)[:, None] * np.uint64(256) + np.arange(256, dtype=np.uint64) + np.uint64(step * 256))
    bits = (seeds & np.uint64(1)).astype(np.int64)
    bits[:, 0] = 0
    return bits


@pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """Fingerprint of each text; NULL counts as empty."""
    out, group, size = [], [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size > TOGETHER:
            out += walk(group)
            group, size = [], 0
    return pd.Series(out + walk(group), dtype=object)


def _notes(marks: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Strides, and notes by fingerprint, walk and step."""
    data = np.frombuffer(bytes.fromhex("".join(marks)), np.uint8).reshape(len(marks), 1 + 2 * NOTES)
    return data[:, 0].astype(np.int64), data[:, 1:].reshape(-1, 2, NOTES)


def thinned(notes: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Notes at every 2nd, 4th, 8th... of their steps, for ``by`` = 1, 2, 3..."""
    if not by.any():
        return notes
    place = np.arange(NOTES) << np.minimum(by, 8)[:, None]
    found = np.take_along_axis(notes, np.minimum(place, NOTES - 1)[:, None, :], axis=2)
    return np.where(place[:, None, :] < NOTES, found, np.uint8(0))


@pandas_udf(DoubleType())
def likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    """Share of two texts that is alike, by their fingerprints; 1 for two empty texts.

    The texts are split where it suits them best. Before the split, the equal
    notes of the walks from the start count, and after it those of the walks
    from the end. Fingerprints that differ are at least one note apart.
    """
    (stride, a), (other_stride, b) = _notes(one), _notes(other)
    coarse = np.maximum(stride, other_stride)
    a, b = thinned(a, coarse - stride), thinned(b, coarse - other_stride)
    reached = (a > 0) | (b > 0)
    steps = reached.sum(axis=2).max(axis=1)
    equal = np.zeros((len(a), 2, NOTES + 1), np.int64)
    np.cumsum(reached & (a == b), axis=2, out=equal[:, :, 1:])
    split = np.arange(NOTES + 1)
    after = np.take_along_axis(equal[:, 1], np.maximum(steps[:, None] - split, 0), axis=1)
    best = np.where(split <= steps[:, None], equal[:, 0] + after, 0).max(axis=1)
    best = np.where((one == other).to_numpy(), steps, np.minimum(best, steps - 1))
    return pd.Series(np.where(steps > 0, best / np.maximum(steps, 1), 1.0))


@pandas_udf(ArrayType(LongType()))
def bands(marks: pd.Series) -> pd.Series:
    """Hashes of runs of BAND notes, at the text's own stride and at the next one, where it meets somewhat longer texts."""
    stride, notes = _notes(marks)
    keys, reached = [], []
    for by in (0, 1):
        runs = thinned(notes, np.full(len(marks), by)).reshape(len(marks), -1, BAND)
        key = mix((stride[:, None] + by).astype(np.uint64) * np.uint64(2 * NOTES) + np.arange(runs.shape[1], dtype=np.uint64))
        for k in range(BAND):
            key = mix(key + runs[:, :, k])
        keys.append(key.view(np.int64))
        reached.append(runs[:, :, 0] > 0)
    return pd.Series([key[own] for key, own in zip(np.hstack(keys), np.hstack(reached))], dtype=object)


def similar(marked: DataFrame, least: float = 0.8) -> DataFrame:
    """Link documents to others of like fingerprint.

    ``marked`` has ``doc_id`` and ``fingerprint``. Returns pairs ``doc_id``
    and ``like``, the smaller doc_id of the two. Equal fingerprints are linked
    to their smallest doc_id. Of different ones, the smallest documents are
    compared if they share a band of sampled notes, and linked if at least
    ``least`` alike.

    Each round compares the members of a band with some of its members: with
    one at first, and with 16 times as many in each later round. It leaves out
    pairs that a chain of links already joins, and ends when no pair is left.
    So alike documents that share a band are always linked, directly or by a
    chain, whatever else is in the band.
    """
    shared_root(marked.sparkSession)
    first = marked.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    links = marked.join(first, "fingerprint").where("doc_id > first").select("doc_id", F.col("first").alias("like")).distinct()
    shared = _banded(first.select("first", F.lit(0).alias("n_shingles"), F.array_distinct(bands("fingerprint")).alias("bands"))).checkpoint()
    left, leaders, groups = shared.withColumn("component", F.col("doc_id")), 1, None
    while True:
        ahead = left.where(F.col("place") < leaders).select("band", F.col("doc_id").alias("b"), F.col("key").alias("before"), F.col("component").alias("other"))
        found = (
            left.join(ahead, "band").where("key > before and component <> other")
            .select(F.greatest("doc_id", "b").alias("a"), F.least("doc_id", "b").alias("b")).distinct()
            .join(first.select(F.col("first").alias("a"), F.col("fingerprint").alias("one")), "a")
            .join(first.select(F.col("first").alias("b"), F.col("fingerprint").alias("two")), "b")
            .where(likeness("one", "two") >= least).select("a", "b").checkpoint()
        )
        links = links.union(found)
        groups = connected_components(found if groups is None else found.union(groups)).checkpoint()
        left = _apart(shared.where(F.col("place") >= leaders), groups)
        if left.isEmpty():
            return links.distinct()
        leaders *= 16


def with_next(docs: DataFrame) -> DataFrame:
    """Add ``next_text`` and ``next_fingerprint``, those of the following document by ascending doc_id.

    ``docs`` has ``doc_id``, ``text`` and ``fingerprint``. The last document is
    followed by the first; a row without doc_id comes before all others, and
    rows that repeat one are ordered by their text. The ids are cut into a
    range for each shuffle partition. The first document of a range is also
    sent to the range before, so every range is ordered on its own.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    ids = docs.select(place.alias("place"))
    cuts = sorted({int(c) for c in ids.approxQuantile("place", [k / ranges for k in range(1, ranges)], 0.1 / ranges)})
    number = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col("place"))) if cuts else F.lit(0)
    heads = [row["head"] for row in ids.groupBy(number.alias("range")).agg(F.min("place").alias("head")).orderBy("range").collect()]
    number = F.size(F.filter(F.array(*map(F.lit, heads)), lambda head: head <= F.col("place"))) - 1 if heads else F.lit(0)
    guest = F.when(F.col("place").isin(heads), F.struct(F.pmod(F.col("range") - 1, F.lit(max(1, len(heads)))).alias("range"), F.lit(True).alias("guest")))
    order = Window.partitionBy("to.range").orderBy(F.col("to.guest"), "place", "text")
    return (
        docs.withColumn("place", place).withColumn("range", number)
        .withColumn("to", F.explode(F.array_compact(F.array(F.struct("range", F.lit(False).alias("guest")), guest))))
        .withColumns({"next_text": F.lead("text").over(order), "next_fingerprint": F.lead("fingerprint").over(order)})
        .where("not to.guest").select("doc_id", "text", "fingerprint", "next_text", "next_fingerprint")
    )
