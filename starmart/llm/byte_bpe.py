"""Byte-level BPE encoding and decoding with a published vocabulary.

A text is split into pre-tokens. One that is itself in the vocabulary is found
by a minimal perfect hash; any other is merged pair by pair, lowest rank first,
with a heap over its linked bytes. Texts are cut at single spaces, where
pre-tokens always end, and the ids of frequent pieces are remembered.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How texts split into pre-tokens; part of the vocabulary's definition.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces whose ids a worker remembers (about 150 bytes each).
REMEMBERED = 800_000


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a file of ``base64 rank`` lines; the whole vocabulary, so its size is bounded."""
    if "://" in path:
        lines = [row.value for row in spark.read.text(path).collect()]
    else:
        with open(path) as file:
            lines = file.read().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}


def _hash(key: bytes) -> int:
    return int.from_bytes(blake2b(key, digest_size=8).digest(), "little")


class PerfectHash:
    """Minimal perfect hash by displacement: n keys fill n slots, one array read each."""

    def __init__(self, keys: list[bytes]):
        n = self.size = len(keys)
        self.shifts = [0] * max(1, n // 2)
        self.slots: list[bytes | None] = [None] * n
        buckets: list[list[tuple[int, bytes]]] = [[] for _ in self.shifts]
        for key in keys:
            h = _hash(key)
            buckets[h % len(buckets)].append((h, key))
        free = n
        for number in sorted(range(len(buckets)), key=lambda b: -len(buckets[b])):
            bucket = buckets[number]
            if len(bucket) == 1:  # a lone key takes any free slot, stored as a negative shift
                while self.slots[free - 1] is not None:
                    free -= 1
                self.shifts[number], self.slots[free - 1] = -free, bucket[0][1]
            elif bucket:
                shift = 0
                while len({s for h, _ in bucket if self.slots[s := self._slot(h, shift)] is None}) < len(bucket):
                    shift += 1
                self.shifts[number] = shift
                for h, key in bucket:
                    self.slots[self._slot(h, shift)] = key

    def _slot(self, h: int, shift: int) -> int:
        return (((h ^ shift * 0x9E3779B97F4A7C15) * 0xFF51AFD7ED558CCD & 0xFFFFFFFFFFFFFFFF) >> 30) % self.size

    def find(self, key: bytes) -> int:
        """Slot of the key, or -1."""
        if not self.size:
            return -1
        h = _hash(key)
        shift = self.shifts[h % len(self.shifts)]
        slot = -shift - 1 if shift < 0 else self._slot(h, shift)
        return slot if self.slots[slot] == key else -1


class Tokenizer:
    """Encodes and decodes with one vocabulary; remembered pieces stay with the worker process."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.whole = PerfectHash(list(ranks))
        self.ids = [ranks[key] for key in self.whole.slots]
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.known: dict[str, bytes] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a pre-token outside the vocabulary."""
        ranks, n = self.ranks, len(piece)
        rank, push, pop = ranks.get, heapq.heappush, heapq.heappop
        end = list(range(1, n + 1))  # end of the part that starts here; 0 once it is merged into another
        before = list(range(-1, n))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, start, stop = pop(heap)
            middle = end[start]
            if not middle or middle >= n or end[middle] != stop:
                continue
            end[start], end[middle] = stop, 0
            if stop < n:
                before[stop] = start
                if (r := rank(piece[start : end[stop]])) is not None:
                    push(heap, (r, start, end[stop]))
            if start and (r := rank(piece[before[start] : stop])) is not None:
                push(heap, (r, before[start], stop))
        out, at = [], 0
        while at < n:
            out.append(ranks[piece[at : end[at]]])
            at = end[at]
        return out

    def _piece(self, piece: str) -> bytes:
        """Packed ids of a piece of text that starts and ends where pre-tokens do."""
        ids: list[int] = []
        for match in _SPLIT.findall(piece):
            key = match.encode()
            slot = self.whole.find(key)
            if slot >= 0:
                ids.append(self.ids[slot])
            else:
                ids.extend(self.merge(key))
        return array("i", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Packed 32-bit ids of a text."""
        # Between a space and the non-space before it a pre-token always ends. Where white space
        # runs on around a space, only cuts after a non-space are safe.
        if _WIDE.search(text):
            pieces = _RUNS.findall(text)
        else:
            first, *others = text.split(" ")
            pieces = [first, *[f" {p}" for p in others]]
        known = self.known
        try:
            return b"".join([known[p] for p in pieces])
        except KeyError:
            pass
        if len(known) > REMEMBERED:
            known.clear()
        out = []
        for piece in pieces:
            packed = known.get(piece)
            if packed is None:
                packed = self._piece(piece)
                if len(piece) < 64:
                    known[piece] = packed
            out.append(packed)
        return b"".join(out)


_SPLIT = regex.compile(PATTERN)
_WIDE = regex.compile(r" \s|\s ")
_RUNS = regex.compile(r"\s*\S+|\s+")


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """Return ``doc_id`` and ``tokens``, the ids of each whole text.

    NULL and empty texts have no ids. Special tokens in a text are ordinary
    text. Repeated rows are encoded alike; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Tokenizer(ranks))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared.value
        for batch in batches:
            packed = [tokenizer.encode(text or "") for text in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, packed)]) // 4
            tokens = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(packed), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), tokens], ["doc_id", "tokens"])

    return docs.select(F.col("doc_id").cast("long"), text).mapInArrow(work, "doc_id long, tokens array<int>")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``bytes``, the decoded bytes of ``tokens``, to rows of ``doc_id`` and ``tokens``; NULL counts as no ids."""
    shared = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in batches:
            column = batch.column(1)
            texts = [b"".join(map(token, ids.values.to_numpy().tolist())) if ids.is_valid else b"" for ids in column]
            yield pa.RecordBatch.from_arrays([batch.column(0), column, pa.array(texts, pa.binary())], ["doc_id", "tokens", "bytes"])

    return encoded.select("doc_id", "tokens").mapInArrow(work, "doc_id long, tokens array<int>, bytes binary")


def ranks_path(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
