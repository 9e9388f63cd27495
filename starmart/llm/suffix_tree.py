"""Language-model scores from a probabilistic suffix tree.

The next word depends on the longest context of preceding words that the model
retains. A context is retained if it is frequent and foretells its next words
better than the context one word shorter, whose distribution also smooths its
own. The empty context gives a word's own frequency, smoothed by its spelling.

Spelling has a suffix tree over the characters of a word: a space ends each
word, and a last symbol ends the text.

Counts cover every training text. Words, their contexts and the texts' places
meet in joins, so the contexts can grow with the corpus.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .text import mix, runs, slices, word_hashes

#: Most preceding words in a context, least number of times that it is seen,
#: and least gain in nats over the shorter context.
WORDS, SEEN, BETTER = 2, 4, 6.0

#: Longest context within a word, least share of all symbols that a context precedes, and
#: least gain in nats over the shorter context. At most DEPTH / SHARE contexts are kept.
DEPTH, SHARE, GAIN = 5, 2e-5, 12.0

#: Distinct words or n-grams that a task counts before it passes them on.
HELD = 500_000

#: Symbols any text may use: the code points of Unicode.
SYMBOLS = 0x110000

END = "\n"  # can't be part of a word
_END = mix(np.array([ord(END)], np.uint64))[0]  # its hash, which also stands before a text


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def _word_counts(docs: DataFrame) -> DataFrame:
    """Every word and the end symbol, with its number in training texts."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            words = pa.array(list(counts), pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text, training in zip(batch.column(0), batch.column(1).to_pylist()):
                words = _words(text.as_py())
                if training:
                    counts.update(words)
                    counts[END.encode()] += 1
                else:
                    for word in words:
                        counts.setdefault(word, 0)
                if len(counts) > HELD:
                    yield rows()
                    counts.clear()
        yield rows()

    return docs.select("text", "training").mapInArrow(work, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _grams(words: DataFrame) -> DataFrame:
    """Count the next symbol after every context of up to DEPTH characters."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["gram", "n"])

        counts: Counter[str] = Counter()
        for batch in batches:
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                spelled = " " + word if word == END else f" {word} "
                for i in range(1, len(spelled)):
                    counts[spelled[max(0, i - DEPTH) : i + 1]] += n
                    if len(counts) > HELD:
                        yield rows()
                        counts.clear()
        yield rows()

    longest = words.where("n > 0").select("word", "n").mapInArrow(work, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    size = F.length("gram")
    return (
        longest.select("n", F.substring("gram", -1, 1).alias("next"), F.explode(F.transform(
            F.sequence(F.lit(0), size - 1), lambda d: F.substring("gram", size - d, d))).alias("context"))
        .groupBy("context", "next").agg(F.sum("n").alias("n"))
    )


def grow(words: DataFrame) -> dict[str, dict[str, float]]:
    """Smoothed next-symbol probabilities of every retained context; the empty context is always there."""
    grams = stored(_grams(words), "spellings")
    totals = grams.groupBy("context").agg(F.sum("n").alias("total"))
    least = SHARE * (totals.where("context = ''").agg(F.max("total")).first()[0] or 0)
    frequent = grams.join(totals.where(F.col("total") >= least), "context")
    shorter = frequent.select(F.col("context").alias("parent"), "next", (F.col("n") / F.col("total")).alias("before"))
    retained = (
        frequent.where("context <> ''").withColumn("parent", F.expr("substring(context, 2)")).join(shorter, ["parent", "next"])
        .groupBy("context").agg(F.sum(F.expr("n * ln(n / total / before)")).alias("gain")).where(F.col("gain") >= GAIN)
        .select("context")
    )
    kept = frequent.join(retained.union(retained.sparkSession.createDataFrame([("",)], "context string")), "context", "left_semi")
    tree: dict[str, dict[str, float]] = {"": {}}
    for context, symbol, n in kept.select("context", "next", "n").toArrow().to_pandas().itertuples(index=False):
        tree.setdefault(context, {})[symbol] = n
    for context in sorted(tree, key=len):
        counts, above = tree[context], _state(tree, context[1:]) if context else None
        total, kinds = sum(counts.values()), len(counts) + 1
        smooth = kinds / (total + kinds)
        tree[context] = {s: (1 - smooth) * n / max(total, 1) + smooth * (_chance(above, s) if context else 1 / SYMBOLS) for s, n in counts.items()}
        tree[context][""] = smooth * (above[""] if context else 1 / SYMBOLS)  # bound for symbols never seen here
        if context:
            for s, p in above.items():
                if s and s not in counts:
                    tree[context][s] = smooth * p
    return tree


def _state(tree: dict[str, dict[str, float]], context: str) -> dict[str, float]:
    """Distribution of the longest retained suffix."""
    while context not in tree:
        context = context[1:]
    return tree[context]


def _chance(state: dict[str, float], symbol: str) -> float:
    return state.get(symbol, state[""])


def word_score(tree: dict[str, dict[str, float]], word: str, known: dict[str, float]) -> float:
    """log10 probability of a word and the space after it, or of the end.

    ``known`` remembers the scores of symbols in their contexts between calls.
    """
    spelled, total = " " + word if word == END else f" {word} ", 0.0
    for i in range(1, len(spelled)):
        gram = spelled[max(0, i - DEPTH) : i + 1]
        if gram not in known:
            if len(known) > HELD:
                known.clear()
            known[gram] = math.log10(_chance(_state(tree, gram[:-1]), gram[-1]))
        total += known[gram]
    return total


def _places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Text of each word or end, and hashes of the 0, 1... words before it together with it."""
    hashes, first = word_hashes(data, offsets, lower=True)
    sizes = np.diff(first) + 1
    row = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(row)) + WORDS * (row + 1)
    padded = np.full(len(row) + WORDS * len(sizes), _END)
    inner = np.ones(len(row), bool)
    inner[np.cumsum(sizes) - 1] = False
    padded[at[inner]] = hashes
    return row, [padded[at], *(runs(padded, d + 1)[at - d] for d in range(1, WORDS + 1)), *(runs(padded, d)[at - d] for d in range(1, WORDS + 1))]


def _context_counts(docs: DataFrame) -> DataFrame:
    """Every word after every context, with its number in training texts.

    ``gram`` is the context and the word, and ``shorter`` the same without the
    context's first word.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            training = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            for a, _, data, offsets in slices(batch.column(0), 1 << 23):
                row, found = _places(data, offsets)
                for d in range(1, WORDS + 1):
                    gram, once, back = np.unique(found[d], return_index=True, return_inverse=True)
                    n = np.bincount(back, training[a + row], len(gram)).astype(np.int64)
                    columns = gram, found[WORDS + d][once], found[d - 1][once]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(gram), d, np.int32)), *(pa.array(c.view(np.int64)) for c in columns), pa.array(n)],
                        ["depth", "gram", "context", "shorter", "n"])

    return docs.select("text", "training").mapInArrow(work, "depth int, gram long, context long, shorter long, n long").groupBy(
        "depth", "gram", "context", "shorter").agg(F.sum("n").alias("n"))


def _in_context(grams: DataFrame, shorter: DataFrame) -> DataFrame:
    """Scores of words after contexts of one length, given those after contexts one word shorter."""
    totals = grams.where("n > 0").groupBy("context").agg(F.sum("n").alias("total"), F.count("*").alias("kinds")).where(F.col("total") >= SEEN)
    weighed = grams.join(shorter.withColumnRenamed("gram", "shorter"), "shorter").join(totals, "context", "left").withColumn("chance", F.pow(F.lit(10.0), "score"))
    # Each occurrence is foretold from the others alone, or rare words would make any context look good.
    gain = F.expr("n * ln((n - 1 + kinds * chance) / (total - 1 + kinds) / chance)")
    retained = weighed.where("total is not null and n > 0").groupBy("context").agg(F.sum(gain).alias("gain")).where(F.col("gain") >= BETTER).select("context", F.lit(True).alias("retained"))
    seen = F.when(F.col("n") > 0, F.log10((F.col("n") + F.col("kinds") * F.col("chance")) / (F.col("total") + F.col("kinds"))))
    score = F.when(F.col("retained"), F.coalesce(seen, F.col("score") + F.log10(F.col("kinds") / (F.col("total") + F.col("kinds"))))).otherwise(F.col("score"))
    return weighed.join(retained, "context", "left").select("gram", "known", "base_score", score.alias("score"))


def score(docs: DataFrame) -> DataFrame:
    """Score texts by a model learned from those marked for training.

    ``docs`` has ``doc_id``, ``text`` and the boolean ``training`` (NULL:
    false). Returns ``doc_id``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (log10 probability of the tokens by add-one word frequencies) and
    ``score`` (by the retained contexts). Letters A-Z count as lower case. A NULL or
    empty text is a lone end. Rows that repeat a doc_id are scored one by one.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce("training", F.lit(False)).alias("training"))
    counted = stored(_word_counts(docs), "words")
    trained, distinct, single = counted.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1)).first()
    unseen = (single + 1) / (trained + 2)  # share of words to expect that training texts lack
    tree = spark.sparkContext.broadcast(grow(counted))
    floor = math.log10(trained + distinct + 1)

    def mixed(word: str, n: int, known: dict[str, float]) -> float:
        """log10 probability of a word: its own frequency, smoothed by how the tree spells it."""
        spelled = word_score(tree.value, word, known)
        return math.log10((1 - unseen) * n / trained + unseen * 10**spelled) if n else math.log10(unseen) + spelled

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            words, counts = batch.column(0), batch.column(1).to_pylist()
            scores = [mixed(word, n, known) for word, n in zip(words.to_pylist(), counts)]
            for a, b, data, offsets in slices(words):
                hashes, first = word_hashes(data, offsets)
                own = np.append(hashes, _END)[np.where(np.diff(first) > 0, first[:-1], -1)]
                n = np.array(counts[a:b])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own.view(np.int64)), pa.array((n > 0).astype(np.int64)), pa.array(np.log10(n + 1) - floor), pa.array(scores[a:b], pa.float64())],
                    ["gram", "known", "base_score", "score"])

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Distinct words in context of a run of texts, each with the texts that hold it; every text's end has a row of its own, with the doc_id."""
        for batch in batches:
            for a, b, data, offsets in slices(batch.column(2), 1 << 23):
                row, found = _places(data, offsets)
                gram, last = found[WORDS], np.append(row[1:] != row[:-1], True)
                order = np.flatnonzero(~last)[np.argsort(gram[~last], kind="stable")]
                distinct, starts = np.unique(gram[order], return_index=True)
                texts = pa.ListArray.from_arrays(pa.array(np.append(starts, len(order)).astype(np.int32)), pa.array(row[order].astype(np.int32)))
                first, names = batch.column(0)[a].as_py(), ["first", "doc_id", "gram", "texts"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(distinct), first)), pa.nulls(len(distinct), pa.int64()), pa.array(distinct.view(np.int64)), texts], names)
                alone = pa.ListArray.from_arrays(pa.array(np.arange(b - a + 1, dtype=np.int32)), pa.array(np.arange(b - a, dtype=np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(b - a, first)), batch.column(1).slice(a, b - a), pa.array(gram[last].view(np.int64)), alone], names)

    ending = spark.createDataFrame([(END, 0)], "word string, n long")  # without any training text, texts still end
    words = counted.union(ending).groupBy("word").agg(F.sum("n").alias("n"))
    level = stored(words.mapInArrow(judge, "gram long, known long, base_score double, score double"), "word-scores")
    grams = stored(_context_counts(docs), "contexts")
    for depth in range(1, WORDS + 1):
        level = _in_context(grams.where(F.col("depth") == depth).drop("depth"), level)
        level = stored(level, "context-scores") if depth < WORDS else level
    return (
        docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
        .mapInArrow(places, "first long, doc_id long, gram long, texts array<int>").join(level, "gram")
        .select("doc_id", "known", "base_score", "score", "first", F.explode("texts").alias("text")).withColumn("row", F.col("first") + F.col("text"))
        .groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.count("*").alias("n_tokens"), F.sum("known").alias("n_known"), F.sum("base_score").alias("base_score"), F.sum("score").alias("score"))
        .select("doc_id", "n_tokens", "n_known", F.lit(trained).cast("long").alias("train_tokens"), "base_score", "score")
    )
