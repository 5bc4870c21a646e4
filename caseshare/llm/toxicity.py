"""Scoring toxicity by logistic regression over hashed word n-grams and skip-grams.

The model learns online by FTRL-proximal: each weight has its own learning rate, and an L1
penalty keeps the weights of uninformative features at exactly zero, so that the few
others can be handed to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseshare.llm.batches import bound_text_batches, text_groups
from caseshare.llm.numbering import sampled
from caseshare.llm.shingles import WordHashes, mixed
from caseshare.llm.words import spacer

WORDS_APART = spacer(r"\W+")
BITS = 20                     # features are hashed to 2 ** BITS weights
TRAINING_DOCUMENTS = 10_000   # about so many labelled documents are learned from
PASSES = 8
STEM_LETTERS = 4
RATE, SMOOTHING, L2 = 0.3, 1.0, 1.0
L1 = 1.0                      # times the root of the number of toxic texts, as chance differences grow
TOXIC_FROM = 0.3


def text_features(texts: pd.Series) -> Iterator[np.ndarray]:
    """Per text its hashed words, word pairs, pairs with one word between and word stems, in no fixed order.

    The first letters of a word stand for its stem, so that all its inflected forms count.
    """
    for group in text_groups(texts):
        spaced = [WORDS_APART((text or "").lower()).strip() or None for text in group]
        spelled = pc.ascii_split_whitespace(pa.array(spaced, pa.string()))
        each = spelled.flatten()
        stem = pc.binary_join_element_wise(pc.utf8_slice_codeunits(each, 0, STEM_LETTERS), "-", "")
        ends = spelled.offsets.to_numpy()[1:-1]
        for words, stems in zip(np.split(WordHashes.of(each), ends), np.split(WordHashes.of(stem), ends)):
            pairs = mixed(words[:-1] + np.uint64(1)) + words[1:]
            skips = mixed(words[:-2] + np.uint64(2)) + words[2:]
            yield (mixed(np.concatenate([words, pairs, skips, stems])) >> np.uint64(64 - BITS)).astype(np.int64)


def train_ftrl(examples: list[tuple[np.ndarray, int]], passes: int = PASSES) -> np.ndarray:
    """The weights after ``passes`` over (distinct features, label) examples.

    One more weight, the last, is the log-odds of label 1, where every text starts from.
    """
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    toxic = sum(label for _, label in examples)
    l1 = L1 * max(toxic, 1) ** 0.5
    start = np.log((toxic + 0.5) / (len(examples) - toxic + 0.5))

    def weights(zs: np.ndarray, ns: np.ndarray) -> np.ndarray:
        shrunk = np.sign(zs) * np.maximum(np.abs(zs) - l1, 0.0)
        return -shrunk / ((SMOOTHING + np.sqrt(ns)) / RATE + L2)

    for _ in range(passes):
        for features, label in examples:
            old, squares = weights(z[features], n[features]), n[features]
            error = _probability(start + old.sum()) - label
            z[features] += error - (np.sqrt(squares + error * error) - np.sqrt(squares)) / RATE * old
            n[features] += error * error
    return np.append(weights(z, n), start)


def _probability(margin: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(margin, -30.0, 30.0))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Learn from a repeatable sample of about ``documents`` labelled texts.

    ``labels`` has doc_id and toxic (0 or 1; rows with null are left out). Features are
    computed in parallel; the sample, whose size is bounded, is learned in one task. With
    no labels all weights are zero and every score is 0.5.
    """
    bound_text_batches(docs.sparkSession)
    known = labels.where("toxic IS NOT NULL").select(F.col("doc_id").alias("labelled"), "toxic")
    chosen = known.where(sampled("labelled", documents / max(known.count(), 1))).dropDuplicates(["labelled"])

    @F.pandas_udf("array<int>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([np.sort(pd.unique(found)).astype(np.int32) for found in text_features(texts)])

    def learn(batches):
        examples = [(f, y) for b in batches for f, y in zip(b["features"], b["toxic"])]
        found = train_ftrl(examples)
        used = np.flatnonzero(found)
        yield pd.DataFrame({"feature": used, "weight": found[used]})

    texts = docs.join(F.broadcast(chosen), docs["doc_id"] == chosen["labelled"])
    examples = texts.select("toxic", "labelled", features(docs["text"]).alias("features")).repartition(1)
    learned = (examples.sortWithinPartitions(F.xxhash64("labelled")).select("toxic", "features")
               .mapInPandas(learn, "feature bigint, weight double").collect())
    weights = np.zeros((1 << BITS) + 1)
    for row in learned:
        weights[row["feature"]] = row["weight"]
    return weights


def score_toxicity(docs: DataFrame, weights: np.ndarray, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """Per document: doc_id, score (0 to 1) and predicted (1 from ``toxic_from`` on).

    Null and empty texts get the share of toxic texts among the labelled ones.
    """
    used = np.flatnonzero(weights)
    values = weights[used]

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        dense = np.zeros((1 << BITS) + 1)
        dense[used] = values
        weighs, scores = dense != 0, []
        for found in text_features(texts):
            scores.append(_probability(dense[-1] + dense[np.unique(found[weighs[found]])].sum()))
        return pd.Series(scores, dtype="float64")

    return docs.select("doc_id", score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= toxic_from).cast("int"))
