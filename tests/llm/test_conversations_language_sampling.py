"""Conversation repair, language and importance resampling against plain versions; all texts are made up."""

from __future__ import annotations

import hashlib
import heapq
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import conversation_repair, importance_resampling, language


def best_edits(kinds: list[str]) -> tuple[int, str]:
    """Cheapest edits by a search over (turns used, roles so far), least first."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, edits, used, last = heapq.heappop(heap)
        if used == len(kinds) and last in ("", "a"):
            return cost, edits
        if (used, last) in seen:
            continue
        seen.add((used, last))
        after = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        for role in after.replace("s", ""):
            heapq.heappush(heap, (cost + 2, edits + "I", used, role))
        if used < len(kinds):
            role, mark = kinds[used]
            heapq.heappush(heap, (cost + 3, edits + "D", used + 1, last))
            if mark != "-":
                for to in after:
                    if to == role:
                        heapq.heappush(heap, (cost + (mark == "+"), edits + "K", used + 1, to))
                    elif to != "s":
                        heapq.heappush(heap, (cost + 2 + (mark == "+"), edits + "R", used + 1, to))
    raise AssertionError


def test_cheapest_repair_equals_a_search():
    pick = random.Random(2)
    for _ in range(3000):
        kinds = [pick.choice("suax") + pick.choice("==+-") for _ in range(pick.randrange(12))]
        assert conversation_repair.cheapest_repair("".join(kinds)) == best_edits(kinds), kinds


def test_conversations_are_repaired(spark):
    rows = [  # made up: faults of each kind
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi. "), (1, 3, "user", "More"), (1, 5, "assistant", "Yes!"),
        (2, 1, "user", "Same."), (2, 1, "user", "Same."), (2, 2, "user", " \t"), (2, None, "bot", "Start."),
        (3, None, None, None), (4, 0, "assistant", "Alone."), (None, 1, "user", "No id."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("place", F.lit("clash"))
    found = {r.conv_id: r for r in conversation_repair.repair(turns).collect()}
    counts = lambda i: tuple(found[i][c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))
    says = lambda i: [tuple(t) for t in found[i].repaired]
    assert counts(1) == (1, 0, 0, 1, 0, 1, "KKKKK") and says(1)[3:] == [("user", "More"), ("assistant", "Yes!")]
    assert counts(2) == (0, 1, 1, 0, 3, 10, "RRDD") and says(2) == [("user", "Start."), ("assistant", "Same.")]
    assert counts(3) == (0, 1, 0, 0, 0, 3, "D") and says(3) == []
    assert counts(4) == (0, 0, 0, 0, 0, 2, "IK") and says(4) == [("user", ""), ("assistant", "Alone.")]
    assert counts(None)[5:] == (2, "KI")
    assert conversation_repair.repair(turns.limit(0)).count() == 0


def test_a_very_long_conversation(spark):
    turns = spark.range(20_000).select(
        F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.col("id").cast("string"), F.when(F.col("id") != 7000, ".").otherwise("")).alias("text"))
    found = conversation_repair.repair(turns).first()
    assert (found.cost, found.audit, len(found.repaired), found.repaired[19_999].text) == (1, "K" * 20_000, 20_000, "19999.")


def test_language_slopes_equal_differences():
    draw = np.random.default_rng(0)
    windows = draw.integers(0, 256, (3, language.WINDOW)).astype(np.int16)
    windows[1, 40:] = language.PAD
    number = np.array([0, 1, 2])
    net = language.Network(*[w.astype(float) for w in language.start(3)])
    _, by = language.slopes(net, windows, number)
    for weight, slope in zip(net, by):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        loss = []
        for step in (1e-3, -2e-3):
            weight[at] += step
            loss.append(language.slopes(net, windows, number)[0])
        weight[at] += 1e-3
        assert (loss[0] - loss[1]) / 2e-3 == pytest.approx(slope[at], rel=1e-3)


def test_languages_of_held_out_texts(spark):
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["schr", "ung", "ör", "eit"], "cc": ["the", "ing", "w", "oo"]}  # made-up languages
    pick = random.Random(4)
    text = lambda lang: " ".join("".join(pick.choices(syllables[lang], k=3)) for _ in range(pick.choice([4, 30, 300])))
    rows = [(i, text(lang), lang, 1) for i in range(300) for lang in [pick.choice("abc") * 2]]
    odd = [(-1, None, "aa", 1), (-2, "", "aa", 1), (-3, "12 -- 34", None, 1), (None, "ka", "aa", 1), (-4, "kalomi " * 50_000, None, 1), *rows[:3]]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score int")
    model = language.fit(docs.where("doc_id % 3 <> 0"))
    found = docs.where("doc_id % 3 = 0 or doc_id < 0").select("doc_id", "lang", language.language(F.col("text"), model, docs).alias("found")).collect()
    assert len(found) == 105 and all(0 <= r.found.score <= 1 for r in found)
    assert all(r.found.lang == r.lang for r in found if r.doc_id >= 0)
    assert {r.doc_id: r.found.lang for r in found if r.doc_id < 0} == {-1: "und", -2: "und", -3: "und", -4: "aa"}
    nothing = language.fit(docs.limit(0))
    assert docs.select(language.language(F.col("text"), nothing, docs).alias("found")).where("found.lang <> 'und'").count() == 0


def drawn_plainly(docs, target, percent=25, least=20):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]

    source, wanted = (Counter(b for text in texts for b in features(text)[1]) for texts in ([t for _, t in docs], target))
    all_source, all_target = sum(source.values()) + 10_000, sum(wanted.values()) + 10_000
    out, scores = {}, []
    for doc, text in docs:
        words, own = features(text)
        gain = [math.floor(1000 * math.log((wanted[b] + 1) * all_source / ((source[b] + 1) * all_target))) for b in own]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc] = [len(own), weight, score, None]
        if words >= least:
            scores.append((-score, doc))
    for rank, (_, doc) in enumerate(sorted(scores)[: percent * len(scores) // 100], 1):
        out[doc][3] = rank
    return out


def test_resampling_equals_a_plain_sort(spark, monkeypatch):
    pick = random.Random(6)
    words = ["Tea", "cup", "ärgert", "x9", "und", "-", "a.b", " ", "RUN"] + [f"w{i}" for i in range(200)]
    docs = [(i, " ".join(pick.choices(words, k=pick.choice([0, 5, 19, 20, 60, 400])))) for i in range(400)] + [(900, None), (901, ""), (902, "long " * 40_000)]
    target = [" ".join(pick.choices(words[:40], k=50)) for _ in range(5)] + [None]
    monkeypatch.setattr(importance_resampling, "PIECE", 100)  # so that texts are split within the test
    rows = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, weight int").repartition(5)
    bench = spark.createDataFrame([(t,) for t in target], "text string")
    found = importance_resampling.resample(rows, bench).collect()
    assert {r.doc_id: list(r)[1:] for r in found} == drawn_plainly(docs, target)
    repeated = importance_resampling.resample(rows.union(rows).union(rows.selectExpr("cast(null as long)", "text", "weight").limit(3)), bench).collect()
    ranks = sorted(r.rank for r in repeated if r["rank"] is not None)
    assert len(repeated) == 2 * len(docs) + 3 and ranks == list(range(1, len(ranks) + 1)) and len(ranks) > 50
    assert importance_resampling.resample(rows.limit(0), bench).count() == 0


def test_kth_highest_with_ties(spark):
    pick = random.Random(8)
    keys = [(pick.randrange(6), pick.randrange(-9, 3)) for _ in range(500)]
    table = spark.createDataFrame(keys, "score long, place long")
    for k in (1, 137, 500, 501, 0):
        assert importance_resampling.kth_highest(table, k) == (sorted(keys, reverse=True)[k - 1] if 0 < k <= 500 else None)
