"""Language of texts by a bidirectional gated recurrent network over bytes.

The network reads windows of a text's UTF-8 bytes forwards and backwards and
labels every byte with a probability for each language. A text's probabilities
are the mean over all its bytes. Both directions are computed at once, as the
first axis of every array.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from .text import slices

#: Bytes of a window, and units of each direction.
WINDOW, UNITS = 64, 8
#: Texts of each language to learn from, windows taken from each, and training steps with their windows.
TEXTS, TAKEN, STEPS, BATCH = 400, 8, 400, 192
#: Windows that are computed together.
TOGETHER = 2048

PAD = 256  # fills windows after a text's end


UNDETERMINED = "und"


class Network(NamedTuple):
    """Weights; gates are the update and the reset gate."""

    gate_in: np.ndarray  # direction x byte x 2 units
    new_in: np.ndarray  # direction x byte x units
    gate: np.ndarray  # direction x units x 2 units
    new: np.ndarray  # direction x units x units
    out: np.ndarray  # direction x units x languages
    base: np.ndarray  # languages


def _windows(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut whole texts into padded windows: the windows, and the row that each belongs to."""
    for start, _, data, offsets in slices(column):
        size = np.diff(offsets)
        each = -(-size // WINDOW)
        row = np.repeat(np.arange(len(size)), each)
        at = offsets[row] + WINDOW * (np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each))
        place = at[:, None] + np.arange(WINDOW)
        inside = place < offsets[row + 1][:, None]
        yield np.where(inside, data[np.minimum(place, max(0, len(data) - 1))], PAD).astype(np.int16) if len(data) else np.zeros((0, WINDOW), np.int16), start + row


def _both(windows: np.ndarray) -> np.ndarray:
    """Step x direction x window: bytes as each direction reads them."""
    return np.ascontiguousarray(np.stack([windows.T, windows.T[::-1]], axis=1))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(net: Network, steps: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """State after each step, with the values it came from."""
    state = np.zeros((2, steps.shape[2], net.new.shape[1]), np.float32)
    pick = np.arange(2)[:, None]
    for seen in steps:
        gates = _sigmoid(net.gate_in[pick, seen] + state @ net.gate)
        update, reset = gates[..., : state.shape[2]], gates[..., state.shape[2] :]
        new = np.tanh(net.new_in[pick, seen] + (reset * state) @ net.new)
        before, state = state, state + update * (new - state)
        yield before, gates, new, state


def _label(net: Network, votes: np.ndarray) -> np.ndarray:
    """Probabilities of the languages at every place: window x place x language."""
    both = votes[:, 0] + votes[::-1, 1] + net.base
    both = np.exp(both - both.max(axis=2, keepdims=True))
    return both / both.sum(axis=2, keepdims=True)


def probabilities(net: Network, windows: np.ndarray) -> np.ndarray:
    """Sum of the languages' probabilities over the bytes of each window."""
    votes = np.stack([state @ net.out for *_, state in _read(net, _both(windows))])
    return (_label(net, votes) * (windows.T != PAD)[..., None]).sum(axis=0)


def slopes(net: Network, windows: np.ndarray, language: np.ndarray) -> tuple[float, Network]:
    """Mean loss over all bytes, and its derivatives by backpropagation through time."""
    steps, units = _both(windows), net.new.shape[1]
    trace = list(_read(net, steps))
    share = _label(net, np.stack([state @ net.out for *_, state in trace]))
    real = (windows.T != PAD)[..., None] / max(1, (windows != PAD).sum())
    truth = np.eye(len(net.base), dtype=np.float32)[language]
    loss = -float((np.log(np.maximum((share * truth).sum(axis=2), 1e-30)) * real[..., 0]).sum())
    error = ((share - truth) * real).astype(np.float32)
    error = np.stack([error, error[::-1]], axis=1)  # as each direction reads
    turned = lambda x: np.swapaxes(x, 1, 2)
    by = Network(*[np.zeros_like(w) for w in net])
    by.base[:] = error[:, 0].sum(axis=(0, 1))
    later = np.zeros_like(trace[0][0])
    seen_once = np.eye(PAD + 1, dtype=np.float32)
    for seen, wrong, (before, gates, new, state) in zip(steps[::-1], error[::-1], trace[::-1]):
        update, reset = gates[..., :units], gates[..., units:]
        by.out[:] += turned(state) @ wrong
        later = later + wrong @ turned(net.out)
        to_new = later * update * (1 - new**2)
        to_held = to_new @ turned(net.new)
        to_gates = np.concatenate([later * (new - before), to_held * before], axis=2) * gates * (1 - gates)
        by.new[:] += turned(reset * before) @ to_new
        by.gate[:] += turned(before) @ to_gates
        for d in range(2):
            held = seen_once[seen[d]].T
            by.new_in[d] += held @ to_new[d]
            by.gate_in[d] += held @ to_gates[d]
        later = later * (1 - update) + to_held * reset + to_gates @ turned(net.gate)
    return loss, by


def start(languages: int, seed: int = 1, units: int = UNITS) -> Network:
    draw = np.random.default_rng(seed)
    size = {"byte": PAD + 1, "units": units, "gates": 2 * units, "languages": languages}
    some = lambda a, b, scale: draw.normal(0, scale, (2, size[a], size[b])).astype(np.float32)
    return Network(some("byte", "gates", 0.3), some("byte", "units", 0.3), some("units", "gates", units**-0.5),
                   some("units", "units", units**-0.5), some("units", "languages", 0.3), np.zeros(languages, np.float32))


def train(windows: np.ndarray, language: np.ndarray, languages: int, steps: int = STEPS) -> Network:
    """Fit to windows and the number of their language, with Adam on random batches."""
    net, draw = start(languages), np.random.default_rng(2)
    moment, speed = ([np.zeros_like(w) for w in net] for _ in range(2))
    for step in range(1, steps + 1 if len(windows) else 1):
        chosen = draw.integers(0, len(windows), BATCH)
        _, by = slopes(net, windows[chosen], language[chosen])
        rate = 0.02 * (1 - 0.95 * step / steps)
        for w, slope, m, s in zip(net, by, moment, speed):
            m += 0.1 * (slope - m)
            s += 0.01 * (slope**2 - s)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return net


class Model(NamedTuple):
    languages: list[str]
    net: Network


def fit(labelled: DataFrame) -> Model:
    """Learn from ``doc_id``, ``text`` and ``lang``; rows where one of them is NULL are passed over.

    A bounded sample is used: up to TEXTS documents of each language, chosen by
    a hash of doc_id, and about TAKEN windows spread over each of them.
    """
    rows = labelled.select("doc_id", "lang", "text").dropna()
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id")))
    chosen = rows.select("doc_id", "lang").withColumn("place", place).where(F.col("place") <= TEXTS).select("doc_id", "lang").distinct()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for windows, row in _windows(batch.column(0)):
                first = np.searchsorted(row, row)
                every = -(-np.bincount(row, minlength=1)[row] // TAKEN)
                kept = (np.arange(len(row)) - first) % every == 0
                lang = batch.column(1).take(pa.array(row[kept]))
                yield pa.RecordBatch.from_arrays([pa.array(list(windows[kept]), pa.list_(pa.int16())), lang], ["window", "lang"])

    found = rows.join(F.broadcast(chosen), ["doc_id", "lang"]).select("text", "lang").mapInArrow(cut, "window array<short>, lang string").toArrow()
    windows = np.array(found["window"].to_pylist(), np.int16).reshape(-1, WINDOW)
    languages, number = np.unique(np.array(found["lang"].to_pylist(), str), return_inverse=True)
    order = np.lexsort([*windows.T, number])  # the same model however the rows arrive
    return Model(languages.tolist(), train(windows[order], number[order], len(languages)))


def language(text: Column, model: Model, docs: DataFrame) -> Column:
    """Struct of the likeliest ``lang`` and its probability ``score``.

    A text that is NULL or has no letter gets UNDETERMINED and 0, and so does
    every text if the model saw no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("lang string, score double")
    def read(texts: pd.Series) -> pd.DataFrame:
        languages, net = shared.value
        total = np.zeros((len(texts), len(languages)))
        for windows, row in _windows(pa.array(texts, pa.large_string())):
            for k in range(0, len(row), TOGETHER):
                np.add.at(total, row[k : k + TOGETHER], probabilities(net, windows[k : k + TOGETHER]))
        share = total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)
        return pd.DataFrame({"lang": np.array(languages)[share.argmax(axis=1)], "score": share.max(axis=1)})

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), read(text)).otherwise(unknown) if model.languages else unknown
