"""Corpus operators against brute force, exact round trips and odd rows; all texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import byte_bpe, decontaminate, edit_fingerprints, near_duplicates, pseudonyms, quality, substring_dedup, suffix_tree, toxicity, url_filter
from starmart.llm.components import connected_components
from starmart.llm.text import mix

SCHEMA = "doc_id long, text string, low string"


def corpus(seed: int = 1) -> list[tuple]:
    """Random texts with copies, edited copies, shared passages, reordered passages and odd rows."""
    pick = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["the", "of", "Ärger", "x,"]
    passage = [pick.choice(words) for _ in range(30)]
    texts: list[str | None] = []
    for i in range(60):
        own = [pick.choice(words) for _ in range(pick.choice([1, 2, 5, 12, 13, 14, 40, 300]))]
        if i % 4 == 0:
            own[len(own) // 2 : len(own) // 2] = passage[pick.randrange(10) : pick.randrange(15, 31)]
        texts.append(" ".join(own))
    for i in range(0, 40, 2):
        edited = (texts[i] or "").split()
        if i % 3 and len(edited) > 20:
            edited[pick.randrange(len(edited))] = "changed"
        texts.append("\n".join(edited))
    texts += [None, "", "  \t", "same " * 50, "same " * 40, "a" * 100_000, "z " * 30_000]
    return [(i * 3, text, "clash") for i, text in enumerate(texts)] + [(None, "no id", "x"), (None, texts[4], "x")]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3).cache()


@pytest.fixture()
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeats_match_brute_force(docs, nothing):
    rows = [(i, words_of(text)) for i, text, _ in corpus()]
    first: dict[tuple, int] = {}
    for i, words in rows:
        for k in range(len(words) - 12):
            if i is not None:
                first[key] = min(first.get(key := tuple(words[k : k + 13]), i), i)
    expected = {}
    for i, words in rows:
        gone = set()
        for k in range(len(words) - 12):
            if i is not None and first[tuple(words[k : k + 13])] < i:
                gone.update(range(k, k + 13))
        expected.setdefault(i, []).append((len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    found: dict = {}
    for row in substring_dedup.remove_repeats(docs).collect():
        found.setdefault(row.doc_id, []).append((row.n_words, row.n_removed, row.kept))
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in expected.items()}
    assert sum(n for v in expected.values() for _, n, _ in v) > 500
    assert substring_dedup.remove_repeats(nothing).count() == 0


def test_near_duplicates_match_brute_force(docs, nothing):
    sets = {}
    for i, text, _ in corpus():
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words_of(text)]
        grams = {tuple(words[k : k + 3]) for k in range(len(words) - 2)} or ({tuple(words)} if words else set())
        if i is not None:
            sets[i] = grams
    group = {i: i for i in sets}
    for _ in sets:  # spread the smallest id until nothing moves
        before = dict(group)
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
        if before == group:
            break
    found = [r for r in near_duplicates.near_duplicates(docs, words=3, percent=85).collect() if r.doc_id is not None]
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near_duplicates.near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("listed", [0, 64])
def test_edited_copies_near_the_threshold_match_brute_force(spark, monkeypatch, listed):
    """Made-up copies with one to six replaced or dropped words; some edits recur."""
    monkeypatch.setattr(near_duplicates, "RARE", 30)
    monkeypatch.setattr(near_duplicates, "LISTED", listed)
    draw, texts = random.Random(5), []
    for _ in range(250):
        words = [f"w{k}" for k in range(80)]
        for place in draw.sample(range(80), draw.randint(1, 6)):
            words[place] = draw.choice(["", f"x{draw.randrange(4)}", f"y{draw.random()}"])
        texts.append(" ".join(words))
    sets = [{tuple(w[k : k + 3]) for k in range(len(w) - 2)} for w in (text.split() for text in texts)]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert 1 < len(set(group)) < len(group)
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))


def test_many_near_copies_form_one_group(spark):
    base = [f"b{i}" for i in range(200)]
    rows = [(i, " ".join([*base[:i], f"edit{i}", *base[i + 1 :]])) for i in range(150)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}


def test_components_are_the_same_within_one_task_and_across_many(spark):
    pick = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(i, i) for i in range(50, 53)] + [(pick.randrange(100, 200), pick.randrange(100, 200)) for _ in range(60)]
    component = {node: node for link in links for node in link if link[0] != link[1]}
    for _ in links:
        for a, b in links:
            if a != b:
                component[a] = component[b] = min(component[a], component[b])
    table = spark.createDataFrame(links * 2, "a long, b long")
    for few in (1000, 10):
        assert sorted(map(tuple, connected_components(table, few).collect())) == sorted(component.items())
        assert connected_components(table.limit(0), few).count() == 0


def test_language_model_counts_and_beats_word_frequencies(docs, nothing):
    rows = [(i, text) for i, text, _ in corpus()]
    tokens = lambda text: [w.encode().lower() for w in words_of(text)] + [None]
    known = Counter(t for i, text in rows if i is not None and i % 2 for t in tokens(text))
    found = suffix_tree.score(docs.withColumn("training", F.col("doc_id") % 2 == 1)).collect()
    by_id = {r.doc_id: r for r in found if r.doc_id is not None}
    import math
    for i, text in rows:
        if i is not None:
            own, r = tokens(text), by_id[i]
            base = sum(math.log10((known[t] + 1) / (known.total() + len(known) + 1)) for t in own)
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(known[t] > 0 for t in own), known.total())
            assert r.base_score == pytest.approx(base) and r.score < 0
    assert len(found) == len(rows)
    assert suffix_tree.score(nothing.withColumn("training", F.lit(True))).count() == 0


def test_word_order_counts_in_language_model_scores(spark):
    pick = random.Random(6)
    pairs = [(f"first{i}", f"second{i}") for i in range(20)]
    text = lambda: [word for _ in range(30) for word in pick.choice(pairs)]
    held = text()
    rows = [(i, " ".join(text()), True) for i in range(50)] + [(100, " ".join(held), False), (101, " ".join(reversed(held)), False)]
    found = {r.doc_id: r for r in suffix_tree.score(spark.createDataFrame(rows, "doc_id long, text string, training boolean")).collect()}
    assert found[100].base_score == pytest.approx(found[101].base_score)
    assert found[100].score > found[101].score + 20 and found[100].score > found[100].base_score + 20


def test_tree_gives_distributions(spark):
    words = spark.createDataFrame([("banana", 40), ("bandana", 30), ("cab", 50), (suffix_tree.END, 20)], "word string, n long")
    tree = suffix_tree.grow(words)
    assert len(tree) > 3
    for state in tree.values():
        rest = suffix_tree.SYMBOLS - (len(state) - 1)
        assert sum(p for s, p in state.items() if s) + rest * state[""] == pytest.approx(1, abs=1e-6)


def test_tokens_equal_the_public_encoder(spark, docs, nothing):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = byte_bpe.read_ranks(spark, byte_bpe.ranks_path())
    public = tiktoken.Encoding("public", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    odd = ["a  b", "a   b ", "\n\n x", "x \n y", " ", "   ", "a\tb \t c", "it's  we'll   x", "é 12³ ½ ___ a1b2", "\u3000 漢字 ok\r\n  end  ", "don't'sx  'll", "🙂🙂 🙂"]
    made = spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string").union(docs.select("doc_id", "text").where("length(text) < 50000 or text is null"))
    texts = {(r.doc_id, r.text) for r in made.collect()}
    found = byte_bpe.decode(byte_bpe.encode(made, ranks), ranks).collect()
    assert {(r.doc_id, tuple(r.tokens), bytes(r.bytes)) for r in found} == {(i, tuple(public.encode_ordinary(t or "")), (t or "").encode()) for i, t in texts}
    assert byte_bpe.encode(nothing, ranks).count() == 0


def test_perfect_hash_fills_every_slot():
    keys = [str(i).encode() for i in range(5000)]
    table = byte_bpe.PerfectHash(keys)
    assert sorted(table.find(key) for key in keys) == list(range(5000))
    assert table.find(b"absent") == -1 and byte_bpe.PerfectHash([]).find(b"x") == -1


def test_next_document_and_fingerprints(docs, nothing):
    marked = edit_fingerprints.with_next(docs.select("doc_id", "text").withColumn("fingerprint", edit_fingerprints.fingerprint("text"))).collect()
    order = sorted([(i is not None, i or 0, t is not None, t or "") for i, t, _ in corpus()])
    expected = {(row[1] if row[0] else None, row[3]): order[(k + 1) % len(order)][3] for k, row in enumerate(order)}
    assert {(r.doc_id, r.text or ""): r.next_text or "" for r in marked} == expected
    assert len(marked) == len(order) and len({(r.text or "", r.fingerprint) for r in marked}) == len({r.text or "" for r in marked})
    assert edit_fingerprints.with_next(nothing.select("doc_id", "text").withColumn("fingerprint", F.lit(""))).count() == 0


def test_small_edits_keep_fingerprints_alike(spark):
    pick = random.Random(3)
    texts = ["".join(pick.choice("abcdefgh ") for _ in range(3000)) for _ in range(6)]
    rows = [(k, t) for k, t in enumerate(texts)] + [(10 + k, t[:2000] + "!" + t[2000:]) for k, t in enumerate(texts)]
    marked = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", edit_fingerprints.fingerprint("text")).cache()
    assert {(r.doc_id, r.like) for r in edit_fingerprints.similar(marked).collect()} == {(10 + k, k) for k in range(6)}


def test_like_documents_are_linked_behind_unrelated_ones(spark):
    pick = random.Random(4)
    some = lambda n: bytes(pick.randrange(1, 256) for _ in range(n))
    size = 2 * edit_fingerprints.NOTES
    quarter = size // 4
    one = some(size)
    heads = [some(k * quarter) + one[k * quarter : (k + 1) * quarter] + some(size - (k + 1) * quarter) for k in range(4)]
    rows = [(k, "00" + notes.hex()) for k, notes in enumerate([*heads, one, some(10) + one[10:], one])]  # each band of the last ones also has a head
    found = edit_fingerprints.similar(spark.createDataFrame(rows, "doc_id long, fingerprint string")).collect()
    assert {(r.doc_id, r.like) for r in found} == {(5, 4), (6, 4)}


def test_likeness_falls_with_the_share_replaced(spark):
    pick = random.Random(5)
    text = lambda n: "".join(pick.choice("etaoinshrdlu ") for _ in range(n))
    rows = []
    for size in (50, 2500, 30_000):
        for share in (0.1, 0.5, 0.9):
            for place in (0, 0.5, 1):
                one, gone = text(size), int(size * share)
                start = int((size - gone) * place)
                rows.append((share, one, one[:start] + text(gone) + one[start + gone :]))
    mark = edit_fingerprints.fingerprint
    found = spark.createDataFrame(rows, "share double, one string, two string").select(
        "share", edit_fingerprints.likeness(mark("one"), mark("two")).alias("like")).collect()
    assert len(found) == 27 and all(abs(r.like - (1 - r.share)) < 0.25 for r in found)


def test_different_short_texts_have_different_fingerprints():
    texts = sorted({unit * times for unit in ("a", "b", "ab", "ba", "aab", "abb", "a b", "no", "on") for times in range(1, 15)})
    assert len(set(edit_fingerprints.walk(["", *texts]))) == len(texts) + 1


def test_reordered_benchmark_items_are_found(spark, docs, nothing):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen".split()
    clean = " ".join(reversed(item))
    rows = [(1, "so " + " ".join(item[8:] + ["and"] + item[:8]).upper() + " end"), (2, clean), (3, " ".join(item[:7])), (4, None), (5, "")]
    bench = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None), (None, clean)], "item_id long, text string")
    found = decontaminate.leaks(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert [(r.doc_id, r.item_id, r.coverage) for r in found] == [(1, 7, 1.0)]
    assert decontaminate.leaks(nothing, bench).count() == 0 and decontaminate.leaks(docs, bench.limit(0)).count() == 0


def greedy_tiles(item, document, least):
    """Words of the item that are marked by taking the longest common unmarked run again and again."""
    free, open_ = [True] * len(item), [True] * len(document)
    while True:
        best = (0, 0, 0)
        for j in range(len(document)):
            for i in range(len(item)):
                n = 0
                while i + n < len(item) and j + n < len(document) and item[i + n] == document[j + n] and free[i + n] and open_[j + n]:
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < min(least, len(item)):
            return free.count(False)
        free[i : i + n], open_[j : j + n] = [False] * n, [False] * n


def test_tiles_are_taken_longest_first():
    pick = random.Random(9)
    for _ in range(1500):
        kinds = pick.choice([2, 4, 12])
        item, document = ([pick.randrange(kinds) for _ in range(pick.randrange(low, 24))] for low in (1, 0))
        as_words = lambda numbers: mix(np.array(numbers, np.uint64) + np.uint64(1))
        assert decontaminate.tiled(as_words(item), as_words(document)) == greedy_tiles(item, document, decontaminate.TILE), (item, document)


def test_tiles_of_a_text_that_repeats_a_word():
    same = mix(np.ones(1, np.uint64))
    assert decontaminate.tiled(np.repeat(same, 60), np.repeat(same, 1_000_000)) == 60


def test_benchmark_items_in_small_pieces_and_short_ones_are_found(spark):
    item = [f"i{k}" for k in range(20)]
    pieces = [word for k in (16, 8, 0, 12, 4) for word in [*item[k : k + 4], "and"]]
    changed = [word if k % 5 != 4 else "other" for k, word in enumerate(item)]
    rows = [(1, " ".join(pieces)), (2, " ".join(changed)), (3, "a Short one"), (4, "short and one"), (5, " ".join(item[:11])), (6, "what is the time now")]
    bench = spark.createDataFrame([(7, " ".join(item)), (8, "short one"), (9, "is the time now"), (10, "single"), (11, "")], "item_id long, text string")
    found = decontaminate.leaks(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage) for r in found) == [(1, 7, 1.0), (2, 7, 0.8), (3, 8, 1.0), (6, 9, 1.0)]


@pytest.mark.parametrize("operator, good, bad", [
    (toxicity, "plain words about {} and rivers", "plain words about {} you nasty-insult"),
    (quality, "Some plain prose about {} and rivers, with an end.", "{0}$$$ {0}$$$ {0}$$$ {0}$$$ ### !!"),
])
def test_classifiers_on_held_out_texts(spark, nothing, operator, good, bad):
    text = lambda i: (bad if i % 4 == 0 else good).format(f"topic{i * 7919 % 1000}")
    labelled = spark.createDataFrame([(text(i), int((i % 4 == 0) == (operator is toxicity))) for i in range(400)], "text string, label int")
    model = operator.fit(labelled)
    score = getattr(operator, operator.__name__.rsplit(".", 1)[1])
    rows = [(i, text(i), "x") for i in range(400, 600)] + [(-1, None, None), (-2, "", None)]
    held = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: r.score for r in held.select("doc_id", score(F.col("text"), model, held).alias("score")).collect()}
    assert all((found[i] >= 0.5) == ((i % 4 == 0) == (operator is toxicity)) for i in range(400, 600))
    assert found[-1] == found[-2] and 0 <= found[-1] <= 1
    alone = operator.fit(labelled.limit(0))
    assert held.select(score(F.col("text"), alone, held)).count() == 202


def test_url_rules(spark):
    rules = spark.createDataFrame([("net/", "block"), ("example.net/en/", "allow"), ("a.b.org/x/y/", "block"), ("net/", "block")], "rule string, verdict string")
    cases = {
        "http://WWW.Example.NET/en/1?q": ("www.example.net", "/en/1", "example.net/en/", "allow"), "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"), "http://notnet/": ("notnet", "/", None, "allow"), "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"), "x://c.a.b.org/x/y/z#f": ("c.a.b.org", "/x/y/z", "a.b.org/x/y/", "block"), "x://a.b.org/x/y": ("a.b.org", "/x/y", None, "allow"),
        "http://a.net://b/": ("a.net:", "//b/", None, "allow"), "": ("", "", None, "allow"), "u://net/" + "d/" * 5000: ("net", "/" + "d/" * 5000, "net/", "block"),
    }
    pages = spark.createDataFrame([(i, url, "clash", 1) for i, url in enumerate([*cases, *cases])], "page_id long, url string, rule string, block int")
    found = url_filter.judge_urls(pages, rules).collect()
    assert sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in found) == [(i, *v) for i, v in enumerate([*cases.values()] * 2)]
    assert url_filter.judge_urls(pages, rules.limit(0)).where("rule is null and verdict = 'allow'").count() == len(found)
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_pseudonyms_keep_format_and_stay_linked(spark):
    text = 'Ring +1 (988) 555-2485, card 4041894974608795 or 4041 8949 7460 8795, 70.123.182.155, 2024-02-29, 29/02/2024, ann.b@mail.example.com, 123-45-6789. '
    plain = "Version 3.14 of 2024-02-30, 999.1.1.1, card 4041894974608796, 1.2.3.4.5."  # fails every check
    rows = [(1, text), (2, text + "More."), (3, plain), (4, None), (5, "")]
    found = {r.doc_id: r.text for r in pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    assert found[2] == found[1] + "More." and (found[3], found[4], found[5]) == (plain, None, "")
    assert re.fullmatch(
        r"Ring \+1 \(\d{3}\) \d{3}-\d{4}, card 4\d{15} or 4\d{3} \d{4} \d{4} \d{4}, [\d.]+, \d{4}-\d\d-\d\d, \d\d/\d\d/\d{4}, \w+@\w+\.example, \d{3}-\d\d-\d{4}\. ", found[1])
    for value in re.findall(r"[\w.@()+/-]*\d[\w.@()+/-]*", text):
        assert len(value) < 8 or value not in found[1]
    card, spaced = re.findall(r"4[\d ]{14,17}\d", found[1])
    assert card == spaced.replace(" ", "")
    assert sum(d if k % 2 else d * 2 - 9 * (d > 4) for k, d in enumerate(map(int, card))) % 10 == 0


def test_keys_of_letters_only_are_replaced(spark):
    keys = ["password=deadbeef", 'token = "abcdefabcdefabcdef"']  # made up for the test
    found = [r.text for r in pseudonyms.pseudonymise(spark.createDataFrame([(f"so {key} it is",) for key in keys], "text string"), "key").collect()]
    assert len(found) == 2 and not any("deadbeef" in text or "abcdefabcdef" in text for text in found)


def test_number_permutation_has_no_collisions(spark):
    numbers = spark.range(10_000).select(F.lpad(F.col("id").cast("string"), 4, "0").alias("n"))
    moved = numbers.select(pseudonyms.permuted_digits(F.col("n"), "key", "test").alias("m"))
    assert moved.distinct().count() == 10_000 and moved.where("length(m) <> 4").count() == 0


def test_assigned_secrets_are_replaced_and_plain_words_stay(spark):
    # Made up for the test.
    secret = ["password=Hunter2!x", "password=DEADBEEF01", "token: abc123XYZ789", "API_KEY = 'k-12345678'", '"secret": "s3cr3t-value"', "pwd=00000000000000000000001"]
    plain = ["the password is required", "token: something", "secret = plain words 12", "a token of 123 pages"]
    rows = [(i, f"so {text} it is") for i, text in enumerate(secret + plain)]
    found = {r.i: r.text for r in pseudonyms.pseudonymise(spark.createDataFrame(rows, "i int, text string"), "key").collect()}
    for i, text in rows:
        assert (found[i] == text) == (i >= len(secret)) and len(found[i]) == len(text), found[i]


def test_social_security_numbers_stay_valid_and_apart(spark):
    # All numbers of one serial, and one area's with some serials; made up for the test.
    areas = spark.range(900 * 100).selectExpr("format_string('%03d-%02d-0042', id div 100, id % 100) AS text")
    serials = spark.range(10_000).selectExpr("format_string('665-01-%04d', id) AS text").where("text <> '665-01-0042'")
    numbers = areas.union(serials)
    valid = r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}$"
    found = numbers.select(F.col("text").alias("old"), F.col("text").rlike(valid).alias("good"), "text")
    found = pseudonyms.pseudonymise(found, "key")
    assert found.where("good").count() == found.where("good").select("text").distinct().count() == 898 * 99 + 9998
    assert found.where(F.col("good") & ~F.col("text").rlike(valid)).count() == 0
    assert found.where("not good and text <> old").count() == 0
