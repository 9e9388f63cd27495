"""The corpus queries and the pipeline over a small folder of tables; all texts are made up."""

from __future__ import annotations

import base64
import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

import corpus_pipeline
from starmart.llm import queries

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
ITEM = "which of these seven rivers runs through the old town before it meets the sea near the northern harbour"


def prose(pick: random.Random) -> str:
    return " ".join("".join(pick.choices(["ka", "lo", "mi", "tu", "re", "so"], k=3)) for _ in range(pick.choice([8, 40, 120]))) + "."


def documents() -> list[tuple]:
    pick = random.Random(11)
    texts: list[str | None] = [prose(pick) + (" you vile-insult fool" if i % 4 == 0 else "") for i in range(200)]
    copy = texts[101] + " " + texts[102] + " " + texts[103]
    texts += [copy, copy.replace(".", ". and", 1), prose(pick) + " " + ITEM, prose(pick) + " Write to ann.b@mail.example.com", None, "", " \t"]
    return [(i, text, ["aa", None][i % 2], "web", len(text or "")) for i, text in enumerate(texts)]


def labels() -> list[tuple]:
    return [(i, int(i % 4 != 0), int(i % 4 == 0)) for i in range(180)] + [(150, None, None), (None, 1, 1)]


def write(spark, folder, **tables) -> str:
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).repartition(2).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    pages = [(1, "http://Example.net/en/a?b", ""), (2, "http://example.com/de/", ""), (3, None, None)]
    return write(spark, tmp_path_factory.mktemp("corpus"), documents=documents(), labels=labels(), benchmark=[(5, ITEM), (6, None)], pages=pages)


@pytest.fixture(autouse=True)
def vocabulary(tmp_path, monkeypatch):
    """A vocabulary of single bytes and one merge."""
    tokens = [bytes([b]) for b in range(256)] + [b"ka"]
    (tmp_path / "byte_bpe_multi_50k.tiktoken").write_text("".join(f"{base64.b64encode(t).decode()} {i}\n" for i, t in enumerate(tokens)))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def held(doc, parts, rest):
    return crc32(str(doc).encode()) % parts == rest


def test_urls(spark, folder):
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in queries.judged_urls(spark, folder).collect()}
    assert found == {1: ("example.net", "/en/a", "example.net/en/", "allow"), 2: ("example.com", "/de/", "example.com/de/", "block"), 3: ("", "", None, "allow")}


@pytest.mark.parametrize("query, threshold, label", [("quality_scores", 0.3, 1), ("toxicity_scores", 0.5, 2)])
def test_classifiers_learn_from_other_documents_only(spark, folder, tmp_path, query, threshold, label):
    found = {r.doc_id: r for r in getattr(queries, query)(spark, folder).collect()}
    assert set(found) == {d[0] for d in documents()}
    assert all(r.held_out == held(i, 5, 0) and 0 <= r.score <= 1 and r.predicted == (r.score >= threshold) for i, r in found.items())
    turned = [row if row[0] is None or row[1] is None or not held(row[0], 5, 0) else (row[0], 1 - row[1], 1 - row[2]) for row in labels()]
    other = write(spark, tmp_path / "turned", documents=documents(), labels=turned)
    assert {r.doc_id: r.score for r in getattr(queries, query)(spark, other).collect()} == {i: r.score for i, r in found.items()}
    if query == "toxicity_scores":
        judged = [r.predicted == row[label] for row in labels() if row[1] is not None and row[0] is not None and held(row[0], 5, 0) for r in [found[row[0]]]]
        assert sum(judged) >= 0.9 * len(judged) > 20


def test_repeats_and_tokens(spark, folder):
    cut, seen = {r.doc_id: r for r in queries.repeats_removed(spark, folder).collect()}, set()
    for i, text, *_ in documents():
        own, gone = words(text), set()
        windows = [tuple(own[k : k + 13]) for k in range(len(own) - 12)]
        for k, window in enumerate(windows):
            gone.update(range(k, k + 13) if window in seen else ())
        seen.update(windows)
        assert (cut[i].n_words, cut[i].n_removed) == (len(own), len(gone))
        assert cut[i].kept_sha256 == sha(" ".join(w for k, w in enumerate(own) if k not in gone))
    assert cut[200].n_removed > 50
    for r in queries.encoded_documents(spark, folder).collect():
        text = documents()[r.doc_id][1] or ""
        ids = [256 if t == "ka" else ord(t) for t in re.findall("ka|.", text, re.S)]
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha(",".join(map(str, ids))), sha(text))


def test_language_model_counts(spark, folder):
    tokens = {d[0]: [w.lower() for w in words(d[1])] + [None] for d in documents()}
    known = Counter(t for i, own in tokens.items() if not held(i, 7, 2) for t in own)
    for r in queries.language_model_scores(spark, folder).collect():
        own = tokens[r.doc_id]
        base = sum(math.log10((known[t] + 1) / (known.total() + len(known) + 1)) for t in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held(r.doc_id, 7, 2), len(own), sum(t in known for t in own), known.total())
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_languages_and_resampling(spark, folder):
    found = {r.doc_id: r for r in queries.document_languages(spark, folder).collect()}
    assert all(r.held_out == held(i, 4, 2) and r.lang_pred == ("und" if i >= 204 else "aa") for i, r in found.items())
    drawn = [r["rank"] for r in queries.benchmark_like_documents(spark, folder).collect()]
    many = sum(len(re.findall("[a-z]+", d[1] or "")) >= 20 for d in documents())
    assert len(drawn) == len(documents()) and sorted(r for r in drawn if r) == list(range(1, many * 25 // 100 + 1))


def test_pipeline_drops_what_it_should_and_keeps_the_rest(spark, folder):
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    kept = {d[0] for d in documents()} - {i for i in range(200) if i % 4 == 0} - {201, 202}
    assert len(set(found) ^ kept) <= 4 and not {201, 202} & set(found) and {200, 203, 204, 205, 206} <= set(found)
    decoded = bytes(b for t in found[203].tokens for b in ([107, 97] if t == 256 else [t])).decode()
    assert "ann.b" not in decoded and "@" in decoded
    assert [len(found[i].tokens) for i in (204, 205, 206)] == [0, 0, 2]


def test_pipeline_over_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path / "empty")).count() == 0
