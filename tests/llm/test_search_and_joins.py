"""Ranked search, importance resampling and the similarity join, compared with brute force.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from caseshare.llm import importance, search, similarity_join
from tests.llm.test_exact_operators import WORDS, copies, shingle_sets, table


def words_of(text):
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def common_words(seed, n, longest=200):
    """Texts in which a few words are frequent and most are rare, with odd characters between them."""
    rng = random.Random(seed)
    return ["".join(rng.choice(["Ñandú", "É", "the", "W7"] + WORDS[:1 + int(400 * rng.random() ** 4)]) + rng.choice(" .\n_")
                    for _ in range(rng.randint(0, longest))) for _ in range(n)]


def ranked(texts, items, k):
    docs = {i: Counter(words_of(t)) for i, t in enumerate(texts) if words_of(t)}
    total = sum(sum(c.values()) for c in docs.values())
    found = {}
    for item, text in items:
        scores = []
        for i, counts in docs.items():
            m = 75 + 25 * sum(counts.values()) * len(docs) // total
            score = 0
            for term in words_of(text):
                df = sum(term in c for c in docs.values())
                w = math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * df + 1)))
                score += w * (10 ** 9 * counts[term] // (1000 * counts[term] + 12 * m))
            if score:
                scores.append((-score, i))
        found |= {(item, rank): (i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return found


@pytest.mark.parametrize("postings, read, query_bytes", [(4_000_000, 32, 16 << 20), (300, 1, 400)])
def test_search_matches_brute_force(spark, monkeypatch, postings, read, query_bytes):
    monkeypatch.setattr(search, "BLOCK_POSTINGS", postings)
    monkeypatch.setattr(search, "FIRST_READ", read)
    texts = common_words(1, 250) + ["w1 w2 w3"] * 30 + [None, "", "...", "w9 " * 3000]
    items = list(enumerate(common_words(2, 12, 30))) + [(90, None), (91, "never-said"), (92, "w1 W1 w2"), (93, "w350")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    got = search.search(table(spark, texts).repartition(3), benchmark, k=7, query_bytes=query_bytes).collect()
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in got} == ranked(texts, items, 7)
    assert len({(r.item_id, r["rank"]) for r in got}) == len(got)


def test_search_stops_before_the_ends_of_its_lists():
    """With one clear winner, the many documents with a low impact are never looked up."""
    n = 5000
    impacts = search.np.r_[1000, search.np.ones(n - 1, int)]
    block = search.Block(search.np.arange(n), search.np.arange(n), search.np.zeros(n, int), impacts, 1)
    looked_up = []
    look_up = block._look_up
    block._look_up = lambda terms, docs: (looked_up.extend(docs), look_up(terms, docs))[1]
    nothing = search.np.empty(0, int), search.np.empty(0, int)
    scores, ids = block.best(search.np.array([0]), search.np.array([3]), 1, nothing)
    assert (list(scores), list(ids)) == ([3000], [0]) and len(looked_up) == search.FIRST_READ


def test_search_without_documents_or_items(spark):
    items = spark.createDataFrame([(1, "w1"), (1, "w1"), (1, "w2"), (None, "w2")], "item_id int, text string")
    docs = table(spark, ["w1", "w2 w2", "w3"])
    assert search.search(docs.limit(0), items).count() == 0
    assert search.search(docs, items.limit(0)).count() == 0
    assert Counter(r.item_id for r in search.search(docs, items).collect()) == {1: 2, None: 1}


def importance_of(texts, target, share):
    def buckets(text):
        said = [w.encode() for w in words_of(text)]
        return [crc32(r) % 10_000 for r in said + [b" ".join(p) for p in zip(said, said[1:])]]
    s, t = (Counter(b for text in of for b in buckets(text)) for of in (texts, target))
    rows, drawn = {}, []
    for i, text in enumerate(texts):
        gains = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
                 for b in buckets(text)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        rows[i] = len(gains), weight, score
        if len(words_of(text)) >= 20:
            drawn.append((-score, i))
    best = sorted(drawn)[:share * len(drawn) // 100]
    ranks = {i: rank for rank, (_, i) in enumerate(best, 1)}
    return {i: (*row, ranks.get(i)) for i, row in rows.items()}


@pytest.mark.parametrize("share", [0, 25, 100])
def test_importance_resampling_matches_brute_force(spark, share):
    texts, target = common_words(3, 400, 60) + [None, "", "W1", "w9 " * 5000], common_words(4, 30) + [None]
    benchmark = spark.createDataFrame([(t,) for t in target], "text string")
    got = importance.rank_by_importance(table(spark, texts).repartition(5), benchmark, share).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in got} == importance_of(texts, target, share)


def test_importance_resampling_with_repeated_and_missing_ids(spark):
    text = " ".join(WORDS[:25])
    docs = spark.createDataFrame([(1, text)] * 8 + [(None, text)], "doc_id bigint, text string")
    target = spark.createDataFrame([(text,)], "text string")
    got = importance.rank_by_importance(docs, target, 25).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2] and len(got) == 9
    assert [r.score for r in got if r.doc_id is None] == [None]
    assert importance.rank_by_importance(docs.limit(0), target.limit(0)).count() == 0


def test_nth_key_of_uneven_partitions_with_ties(spark):
    rng = random.Random(5)
    keys = [(rng.randint(-3, 3), rng.randint(0, 300)) for _ in range(700)]
    frame = spark.createDataFrame(keys, "a bigint, b bigint").repartitionByRange(6, "a").checkpoint()
    assert [importance.nth_key(frame, n) for n in (1, 2, 350, 699, 700)] == [
        sorted(keys)[n - 1] for n in (1, 2, 350, 699, 700)]


@pytest.mark.parametrize("similarity, task_rows, classes", [(90, 1000, 1000), (60, 3, 2), (80, 2, 1)])
def test_similarity_join_matches_brute_force(spark, monkeypatch, similarity, task_rows, classes):
    monkeypatch.setattr(similarity_join, "GROUP_TASK_ROWS", task_rows)
    monkeypatch.setattr(similarity_join, "LARGE_CLASSES", classes)
    texts = copies(6, 15, 12) + ["a b c d", "A b c d", None, "", " \n", "one", "one", "one two", "w1 " * 5000]
    sets = shingle_sets([t and t.lower() for t in texts], 3)
    parent = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= similarity * len(sets[i] | sets[j]):
                low, high = sorted((parent[i], parent[j]))
                parent = [low if p == high else p for p in parent]
    got = {r.doc_id: r for r in similarity_join.join_similar(table(spark, texts), 3, similarity).collect()}
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [got[i].component_id for i in range(len(texts))] == parent


def test_similarity_join_of_no_documents_and_of_repeated_or_missing_ids(spark):
    assert similarity_join.join_similar(table(spark, [])).count() == 0
    a, b = " ".join(WORDS[:40]), " ".join(WORDS[100:150])
    docs = spark.createDataFrame([(None, a), (3, a), (5, a), (5, b), (9, b), (6, None)], "doc_id bigint, text string")
    got = Counter((r.doc_id, r.component_id) for r in similarity_join.join_similar(docs).collect())
    assert got == {(None, None): 1, (3, 3): 1, (5, 3): 1, (5, 5): 1, (9, 5): 1, (6, 6): 1}


@pytest.mark.parametrize("shared, only_a, only_b", [(440, 50, 50), (500, 30, 0), (9, 1, 0), (5000, 0, 400), (0, 300, 20)])
def test_parity_bits_bound_the_difference_of_two_sets(shared, only_a, only_b):
    runs = np.random.default_rng(shared).integers(0, 1 << 63, only_a + shared + only_b, np.uint64)
    a, b = runs[:only_a + shared], runs[only_a:]
    found = similarity_join.least_difference(similarity_join.parity_bits(a), similarity_join.parity_bits(b))
    assert min(only_a + only_b, 10) // 2 < found + 1 <= only_a + only_b + 1


def test_similarity_join_moves_only_texts_that_are_similar_enough(spark, monkeypatch):
    moved, of_pairs = [], similarity_join._of_pairs

    def counted(values, pairs):
        if "text" in values.columns:
            moved.extend(r.id for r in of_pairs(values, pairs).select("id").collect())
        return of_pairs(values, pairs)
    monkeypatch.setattr(similarity_join, "_of_pairs", counted)
    said = [f"word{i}" for i in range(400)]
    variants = [[f"other{v}x{i}" if i % 20 == v else w for i, w in enumerate(said)] for v in range(6)]   # 74 per cent alike
    texts = [" ".join(words) for words in [said, said[:-1] + ["end"], *variants]]
    got = {r.doc_id: r.component_id for r in similarity_join.join_similar(table(spark, texts), 3, 90).collect()}
    assert got == {0: 0, 1: 0} | {i: i for i in range(2, 8)}
    assert sorted(moved) == [0, 1]
