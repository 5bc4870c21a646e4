"""Judging text quality by rules whose accuracies are estimated from their agreement.

Each rule votes that a document is good or junk, or abstains. Nobody has labelled the
documents; expectation-maximisation finds how often each rule is right on good and on junk
documents from how the rules agree. A document's posterior probability of being good then
weighs all votes, so one mistaken rule doesn't reject it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseshare.llm.batches import bound_text_batches
from caseshare.session import new_output_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
_CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]{2,}")
# Letters with at most one mark after them; the group holds a mark that ends a sentence.
_PLAIN_WORD = re.compile(r"(?<!\S)[^\W\d_]+(?:[,;:]|([.!?]))?(?!\S)")
SYMBOLS = "#*$%&|<>"
GOOD, ABSTAIN, JUNK = 1, 0, -1
THRESHOLD = 0.5

_MEASURES = {"n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint", "n_dup_lines": "bigint",
             "n_repeat_words": "bigint", "n_capitals": "bigint", "n_plain_words": "bigint", "n_ends": "bigint",
             "n_distinct_words": "bigint"}


def repeated_words(words: Sequence[str], window: int = 5) -> int:
    """Words inside windows of ``window`` words that occur twice or more."""
    windows = list(zip(*(words[i:] for i in range(window))))
    if len(set(windows)) == len(windows):
        return 0
    seen: set[tuple] = set()
    twice = {w for w in windows if w in seen or seen.add(w)}
    total = covered = 0
    for i, w in enumerate(windows):
        if w in twice:
            total += i + window - max(covered, i)
            covered = i + window
    return total


def measure_text(text: str | None) -> tuple[int, ...]:
    """The measures of one text, in the order of the columns; zeros for null."""
    text = text or ""
    words = WORD.findall(text)
    lines: set[str] = set()
    repeats = 0
    for line in text.split("\n"):
        if line in lines:
            repeats += 1
        elif WORD.search(line):
            lines.add(line)
    plain = _PLAIN_WORD.findall(text)
    return (len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), repeats, repeated_words(words),
            sum(map(len, _CAPITALS.findall(text))), len(plain), len(plain) - plain.count(""), len(set(words)))


def measure(docs: DataFrame, keep: str | Column = "doc_id") -> DataFrame:
    """The column ``keep`` and a struct ``measures`` of counts over the whole text."""
    bound_text_batches(docs.sparkSession)

    @F.pandas_udf(", ".join(f"{n} {t}" for n, t in _MEASURES.items()))
    def measures(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure_text(t) for t in texts], columns=list(_MEASURES))
    return docs.select(keep, measures("text").alias("measures"))


def votes() -> Column:
    """The rules' votes as an array of 1 (good), 0 (abstain) and -1 (junk)."""
    def m(name: str) -> Column:
        return F.col(f"measures.{name}")
    words = F.greatest(m("n_words"), F.lit(1))

    def rule(value: Column, good: float, junk: float) -> Column:
        """Good up to ``good``, junk from ``junk`` on, nothing between."""
        vote = F.when(value <= good, GOOD).when(value >= junk, JUNK).otherwise(ABSTAIN)
        return F.when(m("n_words") < 10, ABSTAIN).otherwise(vote).cast("tinyint")

    return F.array(
        rule(m("n_symbols") / words, 0.05, 0.3),
        rule(1 - m("n_plain_words") / words, 0.2, 0.4),
        rule(m("n_capitals") / F.greatest(m("word_chars"), F.lit(1)), 0.1, 0.4),
        rule(-m("n_ends") / words, -0.02, -0.005),
        rule(-m("n_distinct_words") / F.sqrt(words), -2.0, -1.0),
        rule(m("n_dup_lines") / words, 0.005, 0.03),
        rule(F.abs(m("word_chars") / words - 6), 3.0, 6.0))


@dataclass(frozen=True)
class LabelModel:
    """Share of good documents, and per rule the chance of each vote on junk and good ones."""

    good: float
    chances: tuple[dict[int, tuple[float, float]], ...]

    def posterior(self, pattern: Sequence[int]) -> float:
        """Probability that a document with these votes is good."""
        odds = math.log(self.good / (1 - self.good))
        for vote, chance in zip(pattern, self.chances):
            if vote != ABSTAIN:
                odds += math.log(chance[vote][1] / chance[vote][0])
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))


def fit_label_model(patterns: dict[tuple[int, ...], int], rounds: int = 100) -> LabelModel:
    """Estimate the rules' accuracies from how many documents show each vote pattern.

    Starts from the majority of the votes. Abstaining tells nothing about quality. Each
    vote gets one made-up document on either side, so no chance is ever zero.
    """
    rules = len(next(iter(patterns), ()))
    belief = {p: 0.5 + 0.45 * ((sum(p) > 0) - (sum(p) < 0)) for p in patterns}
    model = LabelModel(0.5, tuple({GOOD: (0.5, 0.5), JUNK: (0.5, 0.5)} for _ in range(rules)))
    for _ in range(rounds if patterns else 0):
        good = sum(n * belief[p] for p, n in patterns.items())
        chances = []
        for r in range(rules):
            mass = {v: [1.0, 1.0] for v in (GOOD, JUNK)}
            for p, n in patterns.items():
                if p[r] != ABSTAIN:
                    mass[p[r]][0] += n * (1 - belief[p])
                    mass[p[r]][1] += n * belief[p]
            totals = [mass[GOOD][s] + mass[JUNK][s] for s in (0, 1)]
            chances.append({v: (mass[v][0] / totals[0], mass[v][1] / totals[1]) for v in mass})
        model = LabelModel((good + 1) / (sum(patterns.values()) + 2), tuple(chances))
        belief = {p: model.posterior(p) for p in patterns}
    return model


def judge(measured: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``base_failed``, ``quality`` (posterior probability of good) and ``kept``.

    A text of fewer than 10 words, or with over a fifth of them repeated, fails outright;
    so do null and empty ones. The patterns of all documents are counted in Spark; with 7
    rules there are at most 3 ** 7 of them to fetch and to hand back as a lookup.
    """
    voted = measured.withColumn("__votes", votes())
    patterns = {tuple(r["__votes"]): r["count"] for r in voted.groupBy("__votes").count().collect()}
    model = fit_label_model(patterns)
    known = measured.sparkSession.createDataFrame(
        [(list(p), model.posterior(p)) for p in patterns], "__of array<tinyint>, quality double")
    n = F.col("measures.n_words")
    failed = (n < 10) | (100 * F.col("measures.n_repeat_words") > 20 * n)
    return (voted.join(F.broadcast(known), F.col("__votes") == F.col("__of"))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
            .drop("__votes", "__of"))


def keep_good(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that are kept, with all their columns.

    They are stored with their measures first, as measuring a text costs far more than reading
    it again. Counting the votes then reads the measures alone.
    """
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document")
    path = new_output_path(docs.sparkSession, "measured")
    measure(docs, whole).write.parquet(path)
    return judge(docs.sparkSession.read.parquet(path), threshold).where("kept").select("document.*")
