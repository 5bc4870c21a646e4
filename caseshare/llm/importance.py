"""Drawing the documents that most resemble a target collection, by importance resampling.

1. Runs of one and two words are hashed into buckets and counted, once over the documents and
   once over the target texts. A bucket's gain is the logarithm of how much more often the
   target uses it; a document's weight is the mean gain of its runs.
2. Gumbel noise, repeatable for each doc_id, turns the weights into scores. The highest scores
   are then a draw without replacement in which a weight acts as a log-probability.
3. The lowest score still drawn is found without sorting: every partition names the median of
   its remaining scores, and the median of those, weighted by how many remain, rules out at
   least a quarter of all that remain. Only the documents drawn are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseshare.llm.batches import bound_text_batches
from caseshare.llm.words import text_words
from caseshare.operators.ranking import number_rows
from caseshare.session import shared_folder

BUCKETS = 10_000
RUN_WORDS = 2
REWRITE = 8      # remaining keys are written anew once they are so many times fewer


def feature_buckets(words: list[bytes]) -> np.ndarray:
    """The bucket of every run of 1 to ``RUN_WORDS`` consecutive words, repeats included."""
    runs = (b" ".join(run) for n in range(1, RUN_WORDS + 1) for run in zip(*(words[i:] for i in range(n))))
    return np.fromiter(map(crc32, runs), np.int64) % BUCKETS


def count_buckets(texts: DataFrame) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(feature_buckets(text_words(text)), minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    counted = texts.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "bucket bigint, n bigint")
    found = np.zeros(BUCKETS, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        found[row["bucket"]] = row["n"]
    return found


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's smoothed share in the target and in the source."""
    source_total, target_total = (float(counts.sum() + BUCKETS) for counts in (source, target))
    return np.array([math.floor(1000 * math.log((float(t) + 1) * source_total / ((float(s) + 1) * target_total)))
                     for s, t in zip(source, target)], np.int64)


def _medians(batches: Iterator[pd.DataFrame], pivot: tuple[int, int]) -> Iterator[pd.DataFrame]:
    """How many of a partition's keys are below (-1), at (0) and above (1) the pivot, and the median of each."""
    keys = np.concatenate([np.empty((0, 2), np.int64), *(batch.to_numpy(np.int64) for batch in batches)])
    first, second = keys.T
    side = np.where(first != pivot[0], np.where(first < pivot[0], -1, 1),
                    np.where(second == pivot[1], 0, np.where(second < pivot[1], -1, 1)))
    for place in (-1, 0, 1):
        own = keys[side == place]
        if len(own):
            middle = own[np.lexsort((own[:, 1], own[:, 0]))[(len(own) - 1) // 2]]
            yield pd.DataFrame([(place, len(own), *middle)], columns=["side", "n", "first", "second"])


def _key(values: tuple[int, int]) -> Column:
    return F.struct(*(F.lit(value).cast("bigint") for value in values))


def nth_key(keys: DataFrame, n: int) -> tuple[int, int]:
    """The ``n``-th smallest row, from 1, of a table of two bigint columns.

    Each round costs one pass over the keys that remain and sends one row per partition and
    side to the driver. ``keys`` should be stored, as it is read in every round.
    """
    pair = F.struct(*keys.columns)
    written, pivot = keys.count(), (-1 << 63, -1 << 63)
    while True:
        found = keys.mapInPandas(partial(_medians, pivot=pivot), "side int, n bigint, first bigint, second bigint").collect()
        below, level = (sum(r["n"] for r in found if r["side"] == side) for side in (-1, 0))
        if below < n <= below + level:
            return pivot
        side, keys = (-1, keys.where(pair < _key(pivot))) if n <= below else (1, keys.where(pair > _key(pivot)))
        n -= below + level if side > 0 else 0
        medians = sorted((r["first"], r["second"], r["n"]) for r in found if r["side"] == side)
        remaining = sum(size for *_, size in medians)
        passed = np.cumsum([size for *_, size in medians])
        pivot = medians[int(np.searchsorted(passed, (remaining + 1) // 2))][:2]
        if written >= REWRITE * remaining:
            keys = keys.coalesce(max(1, keys.rdd.getNumPartitions() // REWRITE)).checkpoint()
            written = remaining


def rank_by_importance(docs: DataFrame, target: DataFrame, share: int = 25, least_words: int = 20,
                       seed: int = 7) -> DataFrame:
    """Per document: doc_id, n_features, weight, score and rank.

    ``rank`` numbers the ``share`` per cent of the documents with at least ``least_words``
    words that are drawn, the highest score first and equal scores by doc_id; it is null for
    the others. Null and empty texts have no features and weight 0. Rows without a doc_id
    have no score and are never drawn; rows that repeat one are judged each by its own text.
    """
    spark = docs.sparkSession
    shared_folder(spark)
    bound_text_batches(spark)
    gains = bucket_gains(count_buckets(docs), count_buckets(target))

    @F.pandas_udf("n_words bigint, n_features bigint, weight bigint")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = text_words(text)
            buckets = feature_buckets(words)
            rows.append((len(words), len(buckets), int(gains[buckets].sum()) // max(len(buckets), 1)))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / float(1 << 32))))
    scored = (docs.select("doc_id", weigh(F.col("text").cast("binary")).alias("w")).select("doc_id", "w.*")
              .withColumn("score", F.col("weight") + noise).checkpoint())

    eligible = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    keys = scored.where(eligible).select((-F.col("score")).alias("order"), F.col("doc_id").cast("bigint"))
    wanted = keys.count() * share // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    undrawn = F.lit(None).cast("bigint").alias("rank")
    if not wanted:
        return scored.select(*columns, undrawn)
    last = _key(nth_key(keys, wanted))
    drawn = eligible & (F.struct(-F.col("score"), F.col("doc_id").cast("bigint")) <= last)
    ranked = number_rows(scored.where(drawn).select(*columns), [F.desc("score"), "doc_id"], "rank")
    # Rows that repeat the last key drawn may number more than are wanted.
    rank = F.when(F.col("rank") <= wanted, F.col("rank")).cast("bigint").alias("rank")
    return ranked.select(*columns, rank).union(scored.where(~drawn).select(*columns, undrawn))
