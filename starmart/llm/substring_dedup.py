"""Remove passages that repeat earlier documents, by blocks cut at content-defined anchors.

Every text is cut into blocks: the runs of windows that share an anchor, the
few words with the least hash among those in a window. Anchors depend on
nearby words alone, so a repeated passage is cut alike wherever it stands.
Each block is looked up by its hash among those of all documents. Where an
earlier document lacks a block but others share its anchor, the block's
windows are looked up one by one, so no repeated window is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_root
from .text import _STEP, mix, packed, runs, slices, unpacked, word_hashes

#: Words of an anchor.
ANCHOR = 5

_INVERSE, _ROW = np.uint64(pow(int(_STEP), -1, 1 << 64)), np.uint64(0xD6E8FEB86659FD93)


class Blocks(NamedTuple):
    """Blocks of a run of texts; ``place`` gives the block of each window, -1 for windows that span two texts."""

    row: np.ndarray
    anchor: np.ndarray
    content: np.ndarray
    place: np.ndarray


def blocks(hashes: np.ndarray, first: np.ndarray, window: int) -> Blocks:
    """Cut texts into blocks, given their word hashes and the index of each text's first word."""
    n = len(hashes) - window + 1
    if n <= 0:
        return Blocks(*(np.zeros(0, kind) for kind in (np.int64, np.uint64, np.uint64, np.int64)))
    grams = runs(hashes, ANCHOR)
    least, nearest = grams[:n].copy(), np.arange(n)
    for k in range(1, window - ANCHOR + 1):
        smaller = np.flatnonzero(grams[k : k + n] < least)
        least[smaller], nearest[smaller] = grams[k + smaller], k + smaller
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))[:n]
    inside = np.arange(n) + window <= first[rows + 1]
    new = np.append(True, (nearest[1:] != nearest[:-1]) | (rows[1:] != rows[:-1])) & inside
    place = np.where(inside, np.cumsum(new) - 1, -1)
    start, size = np.flatnonzero(new), np.bincount(place[inside], minlength=int(new.sum())) + window - 1
    power = np.multiply.accumulate(np.append(np.uint64(1), np.full(len(hashes), _STEP)))
    back = np.multiply.accumulate(np.append(np.uint64(1), np.full(n, _INVERSE)))
    sums = np.append(np.uint64(0), np.cumsum(hashes * power[:-1]))
    shape = (size * 64 + nearest[start] - start).astype(np.uint64)
    return Blocks(rows[start], grams[nearest[start]], mix((sums[start + size] - sums[start]) * back[start] + mix(shape)), place)


def _own(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashes of values that differ from text to text."""
    return mix(values.view(np.uint64) + rows.astype(np.uint64) * _ROW)


def _indexed(docs: DataFrame, window: int) -> DataFrame:
    """Anchor and content hash of every distinct block of each document."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for a, _, data, offsets in slices(batch.column(1)):
                found = blocks(*word_hashes(data, offsets), window)
                _, once = np.unique(_own(found.content, found.row), return_index=True)
                once.sort()
                columns = ids[a + found.row[once]], found.anchor[once].view(np.int64), found.content[once].view(np.int64)
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["doc_id", "anchor", "block"])

    return docs.mapInArrow(work, "doc_id long, anchor long, block long")


def _marks(column: pa.Array) -> np.ndarray:
    """Marks of each text, as ``_own`` hashes."""
    rows = np.repeat(np.arange(len(column)), pa.compute.list_value_length(column).fill_null(0).to_numpy())
    return _own(column.flatten().to_numpy(zero_copy_only=False).astype(np.int64), rows)


def _boundary_windows(marked: DataFrame, window: int) -> DataFrame:
    """128-bit hashes of the windows in the blocks that ``marks`` names."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for a, b, data, offsets in slices(unpacked(batch.column(1), batch.column(2))):
                hashes, first = word_hashes(data, offsets)
                found = blocks(hashes, first, window)
                chosen = np.append(np.isin(_own(found.content, found.row), _marks(batch.column(3).slice(a, b - a))), False)[found.place]
                low, high = runs(hashes, window)[chosen], runs(hashes, window, 1)[chosen]
                row = found.row[found.place[chosen]]
                _, once = np.unique(_own(low, row), return_index=True)
                columns = ids[a + row[once]], low[once].view(np.int64), high[once].view(np.int64)
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["doc_id", "low", "high"])

    return marked.select("doc_id", "size", "packed", "marks").mapInArrow(work, "doc_id long, low long, high long")


def remove_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """Cut every word that lies in a run of ``window`` words which an earlier document (smaller doc_id) also holds.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining
    words joined by single spaces. Repeats are judged on the input texts, so a
    passage stays in its first document only. NULL and empty texts have no
    words. Rows without a doc_id have no place in the order and stay whole;
    rows that repeat a doc_id don't count as earlier than each other. Other
    columns are ignored.
    """
    shared_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    named = docs.where("doc_id is not null")
    anchor, block = Window.partitionBy("anchor"), Window.partitionBy("anchor", "block")
    found = (
        _indexed(named, window)
        .withColumn("first", F.min("doc_id").over(block))
        .withColumns({"low": F.min("block").over(anchor), "high": F.max("block").over(anchor)})
        .where("first < doc_id or low < high")
        .select("doc_id", "block", (F.col("first") < F.col("doc_id")).alias("repeated")).checkpoint()
    )
    boundary = found.where("not repeated").groupBy("doc_id").agg(F.collect_list("block").alias("marks"))
    windows = _boundary_windows(packed(named).join(boundary, "doc_id"), window).checkpoint()
    first = windows.groupBy("low", "high").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    repeated = windows.join(first, ["low", "high"]).where("first < doc_id").select("doc_id", F.col("low").alias("mark"))
    marks = found.where("repeated").select("doc_id", F.col("block").alias("mark")).union(repeated).groupBy("doc_id").agg(F.collect_list("mark").alias("marks"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for a, b, data, offsets in slices(unpacked(batch.column(1), batch.column(2))):
                hashes, first = word_hashes(data, offsets)
                found, marks = blocks(hashes, first, window), _marks(batch.column(3).slice(a, b - a))
                own = np.append(np.isin(_own(found.content, found.row), marks), False)[found.place]
                rows = np.append(found.row, 0)[found.place]
                own |= np.isin(_own(runs(hashes, window), rows), marks) & (found.place >= 0)
                start, gone = np.flatnonzero(own), np.zeros(len(hashes) + 1, np.int64)
                gone[start] += 1
                gone[start + window] -= 1
                stay = gone.cumsum()[:-1] == 0
                for row in range(b - a):
                    words, own = data[offsets[row] : offsets[row + 1]].tobytes().split(), stay[first[row] : first[row + 1]]
                    sizes.append(len(words))
                    removed.append(len(words) - int(own.sum()))
                    kept.append(b" ".join(words if not removed[-1] else compress(words, own.tolist())))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"])

    schema = "doc_id long, n_words long, n_removed long, kept string"
    unnamed = docs.where("doc_id is null").select(
        "doc_id", F.lit(None).cast("long").alias("size"), F.col("text").cast("binary").alias("packed"), F.lit(None).cast("array<long>").alias("marks"))
    return packed(named).join(marks, "doc_id", "left").select(*unnamed.columns).union(unnamed).mapInArrow(cut, schema)
