"""Draw the documents that look most like a target collection, with some chance.

Every run of one or two consecutive words is hashed into a bucket. A bucket's
gain says how much more frequent it is in the target texts than in the
documents, and a document's weight is the mean gain of its runs. Adding Gumbel
noise to the weights and keeping the highest sums draws documents without
replacement, in proportion to their likeness to the target.

The gains form one small array that every task scores its texts with. The
lowest score still drawn is found by a quickselect over the whole table: a few
random keys split the open range, exact counts above and at each key tell in
which part the wanted one lies, and the next pass looks at that part alone.
Only the documents drawn are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import shared_root

BUCKETS = 10_000
#: Bytes of a text that are split into words at once.
PIECE = 1 << 20
#: Random keys that each pass of the quickselect counts by.
PIVOTS = 15

_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b in _KEPT else 32 for b in range(256))


def feature_buckets(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words, and the buckets of all runs that end in it, for each piece of a text.

    Words are runs of ASCII letters (lower-cased), digits and all characters
    beyond ASCII.
    """
    data, start, last = text.translate(_WORD_BYTES), 0, []
    while start < len(data):
        end = data.find(b" ", start + PIECE)
        end = len(data) if end < 0 else end
        words = data[start:end].split()
        start = end
        if words:
            single = list(map(crc32, words))
            heads = last + single
            pairs = map(crc32, words[1 - len(last) :], map(crc32, repeat(b" "), heads))
            yield len(words), np.fromiter(chain(single, pairs), np.int64) % BUCKETS
            last = single[-1:]


def _texts(column: pa.Array) -> Iterator[bytes]:
    return (value.as_py() or b"" for value in column.cast(pa.large_binary()))


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Runs of words in each bucket, over all rows of ``text``; summed within each task first."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in _texts(batch.column(0)):
                for _, buckets in feature_buckets(text):
                    counts += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    for row in texts.select("text").mapInArrow(work, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the source."""
    all_source, all_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target))) for s, t in zip(source.tolist(), target.tolist())])


def weigh(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the mean gain rounded down (0 without words)."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in _texts(batch.column(1)):
                words = features = total = 0
                for n, buckets in feature_buckets(text):
                    words, features, total = words + n, features + len(buckets), total + int(gain[buckets].sum())
                rows.append((words, features, total // max(1, features)))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, "doc_id long, n_words long, n_features long, weight long")


def noise(seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the document's id."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def kth_highest(keys: DataFrame, k: int) -> tuple[int, int] | None:
    """The k-th highest of the pairs ``(score, place)``, counting repeated ones; None if there are fewer."""
    key = F.struct("score", "place")
    pair = lambda value: F.struct(F.lit(value[0]).cast("long"), F.lit(value[1]).cast("long"))
    left, turn = keys.select("score", "place"), 0
    while k > 0:
        turn += 1
        chosen = left.orderBy(F.xxhash64("score", "place", F.lit(turn))).limit(PIVOTS).collect()
        pivots = sorted({tuple(row) for row in chosen}, reverse=True)
        if not pivots:
            return None
        counts = left.agg(*[F.count_if(test(pair(p))) for p in pivots for test in (key.__gt__, key.__eq__)]).first()
        above, below, passed = None, None, 0
        for pivot, higher, equal in zip(pivots, counts[::2], counts[1::2]):
            if higher < k <= higher + equal:
                return pivot
            if higher >= k:
                below = pivot
                break
            above, passed = pivot, higher + equal
        # The wanted key lies between two neighbouring pivots.
        if above is not None:
            left = left.where(key < pair(above))
        if below is not None:
            left = left.where(key > pair(below))
        k -= passed
    return None


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """Add ``rank`` (1, 2, 3...) in the given order; rows stay spread over the tasks of the sort."""
    shared_root(rows.sparkSession)
    row = F.monotonically_increasing_id()  # the task in the upper bits, the row within it in the lower 33
    ordered = rows.orderBy(*order).withColumn("row", row).checkpoint()
    task = F.shiftright("row", 33)
    before = F.sum("n").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))  # one row for each task
    starts = ordered.groupBy(task.alias("task")).agg(F.count("*").alias("n")).select("task", F.coalesce(before, F.lit(0)).alias("start"))
    place = F.col("row").bitwiseAND((1 << 33) - 1)
    return ordered.withColumn("task", task).join(F.broadcast(starts), "task").withColumn("rank", F.col("start") + place + 1).drop("task", "row", "start")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents that have at least ``least_words`` words.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of
    every document; rank is NULL for those not drawn. Equal scores are ranked by
    the smaller doc_id. A NULL text has no words. A row without doc_id has no
    score and is never drawn, and of rows that repeat one id as many are drawn
    as fit. Other columns of the inputs are ignored.
    """
    shared_root(docs.sparkSession)
    gain = gains(bucket_counts(docs), bucket_counts(target))
    eligible = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    scored = weigh(docs, gain).withColumn("score", F.col("weight") + noise(seed)).withColumn("eligible", eligible)
    scored = scored.withColumn("place", F.bitwise_not("doc_id")).checkpoint()  # falls as doc_id grows
    result = ["doc_id", "n_features", "weight", "score"]
    wanted = scored.where("eligible").count() * percent // 100
    last = kth_highest(scored.where("eligible"), wanted)
    if last is None:
        return scored.select(*result, F.lit(None).cast("long").alias("rank"))
    drawn = F.col("eligible") & (F.struct("score", "place") >= F.struct(F.lit(last[0]).cast("long"), F.lit(last[1]).cast("long")))
    winners = numbered(scored.where(drawn), F.desc("score"), F.asc("doc_id"))
    rank = F.when(F.col("rank") <= wanted, F.col("rank"))
    return winners.select(*result, rank.alias("rank")).union(scored.where(~drawn | F.col("score").isNull()).select(*result, F.lit(None).cast("long")))
