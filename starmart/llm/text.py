"""Numpy kernels over Arrow text columns, shared by the operators.

A word is a maximal run of characters other than space and the ASCII controls
tab to carriage return. Words are hashed to 64 bits for a whole slice of
documents at once, so the cost is a few array passes per byte and no Python
call per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FIRST, _SECOND = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 64-bit integers that spreads every input bit."""
    x = (x ^ (x >> np.uint64(33))) * _FIRST
    x = (x ^ (x >> np.uint64(29))) * _SECOND
    return x ^ (x >> np.uint64(32))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_BYTE[_SPACE] = 0


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offsets of its rows; NULL counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data if data is not None else b"", np.uint8), offsets


def slices(column: pa.Array, size: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a text column into runs of rows of about ``size`` bytes.

    Yields the first row, the row after the last, their bytes and offsets. A
    longer text forms a run of its own, so memory follows the longest text.
    """
    data, offsets = text_bytes(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        end = min(end, rows)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and for each row the index of its first word (one more at the end)."""
    if lower:
        data = _LOWER[data]
    solid = ~_SPACE[data]
    start = solid.copy()
    start[1:] &= ~solid[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    start[heads] = solid[heads]
    at = np.flatnonzero(start)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    length = np.diff(np.append(at, len(data)))
    place = np.arange(at[0], len(data)) - np.repeat(at, length)
    power = np.multiply.accumulate(np.full(int(length.max()) + 1, _STEP, np.uint64))
    value = _BYTE[data[at[0] :]] * power[place]
    return mix(np.add.reduceat(value, at - at[0])), np.searchsorted(at, offsets)


def runs(hashes: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """64-bit hashes of every ``n`` consecutive items; another seed gives an independent hash."""
    out = np.full(max(0, len(hashes) - n + 1), seed, np.uint64)
    factor = _STEP + np.uint64(2 * seed)
    for i in range(n):
        out *= factor
        out += hashes[i : i + len(out)]
    return mix(out)


def packed(docs: DataFrame) -> DataFrame:
    """Texts (columns ``doc_id`` and ``text``) compressed for a shuffle, with about half the bytes that Spark would write.

    ``unpacked`` gives them back from the columns ``size`` and ``packed``.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_buffer() for text in batch.column(1).cast(pa.large_binary()).fill_null(b"")]
            sizes, small = pa.array([text.size for text in texts], pa.int64()), pa.array([pa.compress(text, "zstd", asbytes=True) for text in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, small], ["doc_id", "size", "packed"])

    return docs.select("doc_id", "text").mapInArrow(work, "doc_id long, size long, packed binary")


def unpacked(sizes: pa.Array, small: pa.Array) -> pa.Array:
    """The texts of ``packed``; a value without a size is a text as it is."""
    texts = [value.as_py() if size is None else pa.decompress(value.as_buffer(), size, "zstd", asbytes=True) for size, value in zip(sizes.to_pylist(), small)]
    return pa.array(texts, pa.large_binary()).cast(pa.large_string())
