"""Find benchmark items inside documents by greedy string tiling.

Documents that hold enough of an item's seeds, the runs of as many words as the
shortest tile has, are compared with it in full: the longest common run of
words is marked, then the longest among unmarked words, and so on. The share of an item's words that end up marked doesn't
depend on the order of its passages, so shuffled copies are caught too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from ..session import shared_root
from .text import runs, slices, word_hashes

#: Words of a seed, and of the shortest tile; an item of fewer words is one seed and one tile.
TILE = 3

#: Bits of the filter that documents are tested with first; its size never changes.
FILTER_BITS = 1 << 24

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _seeds(table: DataFrame, key: str, passing: np.ndarray | None = None) -> DataFrame:
    """Rows with their text, number of words and seed hashes.

    Without a filter, the rows are items: each place in the item has its seed.
    With one, they are documents: only distinct seeds that pass it count, also
    those of short items, and rows without any are left out.
    """
    shared = table.sparkSession.sparkContext.broadcast(passing)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            for a, b, data, offsets in slices(batch.column(1)):
                hashes, first = word_hashes(data, offsets, lower=True)
                sizes, rows, seeds = np.diff(first), [], []
                for n in range(1, TILE + 1):
                    own = runs(hashes, n, TILE - n)
                    row = np.repeat(np.arange(b - a), sizes)[: len(own)]
                    good = np.arange(len(own)) + n <= first[row + 1]
                    if bits is None:
                        good &= (n == TILE) | (sizes[row] == n)
                    else:
                        place = own % np.uint64(FILTER_BITS)
                        good &= (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
                    rows.append(row[good])
                    seeds.append(own[good])
                rows, seeds = np.concatenate(rows), np.concatenate(seeds)
                order = np.lexsort((seeds, rows))
                rows, seeds = rows[order], seeds[order]
                if bits is not None and len(rows):
                    new = np.append(True, (rows[1:] != rows[:-1]) | (seeds[1:] != seeds[:-1]))
                    rows, seeds = rows[new], seeds[new]
                found, starts = np.unique(rows, return_index=True)
                ends = np.append(starts, len(rows)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(seeds.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [c.slice(a, b - a).take(pa.array(found)) for c in batch.columns] + [pa.array(sizes[found]), lists], [key, "text", "n_words", "seeds"])

    return table.select(F.col(key).cast("long"), "text").mapInArrow(work, f"{key} long, text string, n_words long, seeds array<long>")


def _filter(seeds: DataFrame) -> np.ndarray:
    """Bitmap of seed hashes: FILTER_BITS bits, combined on the executors."""
    place = F.expr(f"cast(seed & {FILTER_BITS - 1} as int)")
    words = seeds.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(seed & 63 as int))")).alias("word")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[words["at"].to_numpy()] = words["word"].to_numpy()
    return bits.view(np.uint8)


def _runs_of(words: np.ndarray) -> Callable[[int], np.ndarray]:
    """Karp-Rabin hashes of a text's runs of any length, from sums over its beginnings."""
    power = np.multiply.accumulate(np.append(np.uint64(1), np.full(len(words), _BASE)))
    back = np.multiply.accumulate(np.append(np.uint64(1), np.full(len(words), _INVERSE)))
    sums = np.append(np.uint64(0), np.cumsum(words * power[:-1]))
    return lambda n: (sums[n:] - sums[: len(sums) - n]) * back[: len(sums) - n]


def tiled(item: np.ndarray, document: np.ndarray, least: int = TILE) -> int:
    """Number of item words covered by greedy tiles of at least ``least`` words, or of the whole item if it is shorter.

    Each step marks the longest run that is unmarked in both texts; of equally
    long ones the first in the document, and there the first in the item.
    Memory follows the length of the texts, also where both repeat a word.
    """
    least = min(least, len(item))
    near = np.zeros(len(document) + 1, np.int64)  # only words of shared seeds can be in a tile
    seeds = np.flatnonzero(np.isin(runs(document, least), runs(item, least)))
    near[seeds] += 1
    np.subtract.at(near, seeds + least, 1)
    place = np.flatnonzero(near.cumsum())
    hashes = _runs_of(item), _runs_of(document[place])
    marked = np.zeros(len(item), bool), np.zeros(len(place), bool)

    def free(side: int, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the unmarked runs of ``n`` words."""
        before = np.append(0, np.cumsum(marked[side]))
        good = before[n:] == before[: len(before) - n]
        if side:
            good &= place[n - 1 :] - place[: len(place) - n + 1] == n - 1
        start = np.flatnonzero(good)
        return start, hashes[side](n)[start]

    def first(n: int) -> tuple[int, int] | None:
        if n > min(len(item), len(place)):
            return None
        (own, own_hash), (other, other_hash) = free(0, n), free(1, n)
        shared = np.isin(other_hash, own_hash)
        if not shared.any():
            return None
        at = int(shared.argmax())
        return int(own[np.argmax(own_hash == other_hash[at])]), int(other[at])

    length = len(item)
    while True:
        match = first(length)
        if match is None:  # the next longest: there is a run of n words wherever there is one of more
            low, high = least - 1, length
            while high - low > 1:
                middle = (low + high) // 2
                low, high = (middle, high) if first(middle) else (low, middle)
            if low < least:
                return int(marked[0].sum())
            length = low
            continue
        for side, start in enumerate(match):
            marked[side][start : start + length] = True


@pandas_udf(DoubleType())
def coverage(items: pd.Series, documents: pd.Series) -> pd.Series:
    """Share of each item's words that tiles of the document cover."""
    out, last, words = [], None, None
    for item, document in zip(items, documents):
        if document != last:
            last, words = document, _words(document)
        own = _words(item)
        out.append(tiled(own, words) / len(own))
    return pd.Series(out, dtype=float)


def _words(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return word_hashes(data, np.array([0, len(data)]), lower=True)[0]


def leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.6) -> DataFrame:
    """Documents that hold at least the share ``least`` of a benchmark item.

    Returns ``doc_id``, ``item_id`` and ``coverage``, one row for each pair.
    Letters A-Z count as lower case. NULL and empty texts match nothing; an
    item of fewer than TILE words is found where it stands whole. Rows without
    a doc_id or item_id are passed over; repeated rows count once. Other
    columns are ignored.

    A bitmap of fixed size picks the documents that may share a seed; only
    their texts are moved. An exact join on the seeds counts how many places
    of an item have a seed that the document holds. A tile has at least one
    such place for every TILE words, so pairs with fewer can't reach ``least``.
    """
    shared_root(docs.sparkSession)
    items = _seeds(benchmark.where("item_id is not null").select("item_id", "text").distinct(), "item_id").withColumn("item", F.xxhash64("item_id", "text")).checkpoint()
    seeds = items.select("item", "n_words", F.explode("seeds").alias("seed")).groupBy("item", "n_words", "seed").agg(F.count("*").alias("places"))
    suspects = _seeds(docs.where("doc_id is not null"), "doc_id", _filter(seeds)).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    pairs = (
        suspects.select("row", F.explode("seeds").alias("seed")).join(seeds, "seed")
        .groupBy("row", "item").agg(F.sum("places").alias("places"), F.first("n_words").alias("n_words"))
        .where(F.col("places") * TILE >= F.col("n_words") * least - 1e-6).select("row", "item")
    )
    return (
        pairs.join(items.select("item", "item_id", F.col("text").alias("item_text")), "item")
        .join(suspects.select("row", "doc_id", "text"), "row")
        .withColumn("coverage", coverage("item_text", "text")).where(F.col("coverage") >= least)
        .groupBy("doc_id", "item_id").agg(F.max("coverage").alias("coverage"))
    )
