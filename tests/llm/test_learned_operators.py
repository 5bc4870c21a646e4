"""Corpus operators that learn, judged on held-out rows, and the pipeline's edge cases.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re
from hashlib import blake2b

import numpy as np
import pandas as pd

from caseshare.llm import batches, jobs, language, quality, shingles, toxicity
from caseshare.sources.tables import read_table


def test_quality_rules_agree_with_labels(spark, sf001):
    labels = read_table(spark, sf001, "labels").select("doc_id", "quality")
    kept = jobs.quality_rules(spark, sf001).select("doc_id", "kept")
    rows = kept.join(labels, "doc_id").where("quality IS NOT NULL").collect()
    good, junk = [r for r in rows if r.quality], [r for r in rows if not r.quality]
    assert sum(r.kept for r in good) >= 0.95 * len(good)
    assert sum(not r.kept for r in junk) >= 0.9 * len(junk)


def test_quality_of_odd_documents(spark):
    prose = "The cat sat on a mat today. It was warm there. Nobody came to see it at all."
    rows = [(1, None, "a"), (2, "", "b"), (3, "few words", "c"), (4, prose, "d"), (4, prose, "d"), (5, "x " * 9000, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, kept string")
    assert sorted(tuple(r) for r in quality.keep_good(docs).collect()) == [rows[3], rows[4]]
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_label_model_finds_the_unreliable_rule():
    rng = random.Random(3)
    patterns = {}
    for _ in range(4000):
        truth = 1 if rng.random() < 0.7 else -1
        votes = tuple(truth if rng.random() < right else -truth for right in (0.95, 0.9, 0.85, 0.5))
        patterns[votes] = patterns.get(votes, 0) + 1
    model = quality.fit_label_model(patterns)
    assert abs(model.good - 0.7) < 0.05
    assert abs(model.chances[0][1][1] - 0.95) < 0.05 and abs(model.chances[3][1][1] - 0.5) < 0.08


def test_languages_of_held_out_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents").select("doc_id", "lang")
    rows = jobs.document_languages(spark, sf001).join(docs, "doc_id").where("held_out AND lang IS NOT NULL").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_languages_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "12 !", "en"), (3, "words", "en"), (4, "", None)],
                                 "doc_id int, text string, lang string")
    one = language.identify_languages(docs, language.fit_languages(docs)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in one] == ["und", "und", "en", "und"]
    none = language.identify_languages(docs, language.fit_languages(docs.limit(0))).collect()
    assert {r.lang_pred for r in none} == {"und"}


def test_characters_that_are_no_letters_have_no_language(spark):
    assert [bool(language.letters(t)) for t in ("½", "² Ⅷ", "x²", "語", None)] == [False, False, True, True, False]


def test_language_features_are_all_runs_of_up_to_four_characters():
    """Odd characters included; digits, signs and underscores only part words."""
    text = "Straße_2 x²! \x1c語Ⅷ İl e\u0301 " * 3
    words = language.letters(text)
    assert words == re.findall(r"[^\W\d_]+", text.lower())
    said, counts = f" {' '.join(words)} ", {}
    for start in range(len(said)):
        run = 0
        for size, c in enumerate(said[start:start + 4], 1):
            run = run * int(language._MULTIPLIER) + ord(c) + size
            feature = run * int(language._MULTIPLIER) % 2 ** 64 >> 64 - language._BITS
            counts[feature] = counts.get(feature, 0) + 1
    features, shares = language.text_shares(words)
    assert features.tolist() == sorted(counts)
    assert np.allclose(shares, [10 * counts[f] / sum(counts.values()) for f in sorted(counts)], rtol=1e-12)


def test_pieces_of_a_long_text_count_as_the_whole(monkeypatch):
    words = [random.Random(i).choice(["ein", "Wörter", "und", "a", "語"]) for i in range(200)]
    whole = language.text_shares(words)
    monkeypatch.setattr(language, "_PIECE", 7)
    pieces = language.text_shares(words)
    assert (whole[0] == pieces[0]).all() and (whole[1] == pieces[1]).all()


def test_winners_of_several_texts_at_once():
    model = language.LanguageModel(["de", "en", "fr"], language.FAMILIES)
    assert model.contests == [("", "germanic", "romance"), ("germanic", "de", "en")]
    margins = np.array([[2, 1], [1, -2], [-1, 5], [0, 0]], np.float32)   # one text a row
    languages, scores = model.winner(margins)
    assert languages.tolist() == ["de", "en", "fr", "de"]
    assert np.allclose(scores, 1 / (1 + np.exp([-2, -2, -2, 0])), rtol=1e-6)


def test_a_hundred_unlisted_languages_are_told_apart(spark):
    """Each made-up language has words of its own letters."""
    rng = random.Random(9)
    names = [f"x{i:02}" for i in range(100)]
    spoken = {n: ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=4)) for _ in range(12)] for n in names}
    rows = [(i, " ".join(rng.choices(spoken[n], k=40)), n) for i, n in enumerate(names * 12)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    model = language.fit_languages(docs.where("doc_id < 1000"))
    assert len(model.contests) < 500 and model.weights.nbytes < 64 << 20
    held_out = language.identify_languages(docs.where("doc_id >= 1000"), model).collect()
    assert sum(r.lang_pred == names[r.doc_id % 100] for r in held_out) >= 0.9 * len(held_out)


def test_toxicity_of_held_out_documents(spark):
    rng = random.Random(6)
    calm, rude = [f"word{i}" for i in range(300)], ["blockhead", "nitwit", "dimwits", "dimwitted"]
    rows = [(i, " ".join(rng.choices(calm, k=40) + (rng.choices(rude, k=2) if i % 5 == 0 else []))) for i in range(900)]
    docs = spark.createDataFrame(rows + [(900, None), (901, ""), (902, "calm " * 20000)], "doc_id int, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)] + [(901, None)], "doc_id int, toxic int")
    weights = toxicity.fit_toxicity(docs, labels)
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, weights).collect()}
    right = sum(got[i].predicted == (i % 5 == 0) for i in range(600, 900))
    assert right >= 290 and not any(got[i].predicted for i in (900, 901, 902))
    untaught = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels.limit(0)))
    assert {r.score for r in untaught.collect()} == {0.5}


def test_toxicity_features_equal_those_of_each_text_alone(monkeypatch):
    """Odd texts included; a word that several texts hold is hashed once."""
    hashed = []

    def counted(word, **options):
        hashed.append(word)
        return blake2b(word, **options)

    monkeypatch.setattr(shingles, "blake2b", counted)
    texts = ["One two, two THREE_3!", None, "", " ?! ", "word", "İstanbul’da çok\u00a0güzel ½ 語 e\u0301", "a\x1cb\0c", "one two"] * 3
    got = list(toxicity.text_features(pd.Series(texts)))
    assert len(hashed) == len(set(hashed)) and len(got) == len(texts)

    def hash_of(word):
        return int.from_bytes(blake2b(word.encode(), digest_size=8).digest(), "little")

    def spread(value):
        return int(shingles.mixed(np.array([value % 2 ** 64], np.uint64))[0])

    for text, found in zip(texts, got):
        words = re.findall(r"\w+", (text or "").lower())
        plain = [hash_of(w) for w in words] + [hash_of(f"{w[:4]}-") for w in words]
        for apart in (1, 2):
            plain += [spread(hash_of(a) + apart) + hash_of(b) for a, b in zip(words, words[apart:])]
        assert sorted(found.tolist()) == sorted(spread(p) >> 44 for p in plain)


def test_text_groups_keep_order_and_size():
    texts = pd.Series(["abc", None, "de", "f" * 50, "", "g"])
    groups = [g.tolist() for g in batches.text_groups(texts, letters=5)]
    assert groups == [["abc", None, "de"], ["f" * 50], ["", "g"]]
    assert list(batches.text_groups(texts[:0])) == []
