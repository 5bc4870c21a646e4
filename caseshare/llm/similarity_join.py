"""Joining documents whose sets of word runs overlap strongly, by rare-first prefixes.

Two sets can only be similar enough if the rarest runs of each, its prefix, share one. So
documents meet on the runs of their prefixes alone:

1. Runs are counted by hash in a table of fixed size, which puts them in one order for all
   documents, from rare to frequent. Texts with equal sets go on as one.
2. Documents that share a prefix run form a group. The one with the fewest rarer runs, most
   likely the text the others were copied from, is compared with the rest. That joins most of
   a group of copies at a cost in proportion to its size.
3. Where a group still holds several components, the documents outside its largest are
   compared with the others.
4. A pair is looked at only if its sizes (length filter) and what follows the shared run
   (positional filter) can reach the overlap it needs. Then the parity bits of both sets are
   compared: more differences there than the sets may have rule the pair out. Each pair that is
   left is verified once, on full sets.

What is shuffled stays small beside the texts: each prefix run moves once to its group, and only
texts of pairs that are verified move, not their sets, which are larger.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseshare.llm.batches import bound_text_batches
from caseshare.llm.components import connected_components
from caseshare.llm.shingles import shingle_set
from caseshare.session import shared_folder

SHINGLE_WORDS = 5
SIMILARITY = 80              # per cent
FREQUENCY_SLOTS = 1 << 18    # counters of runs; only runs more frequent than chance in a slot stand out
PARITY_BITS = 2              # parity bits per run of a set, at least
GROUP_TASK_ROWS = 1_000      # documents of a group that one task compares with those outside
BROADCAST_IDS = 2_000_000    # doc_ids, of 8 bytes, up to which they are broadcast
LARGE_CLASSES = 1_000        # most frequent texts whose copies are joined where they lie


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(FREQUENCY_SLOTS)).astype(np.int64)


def run_frequencies(docs: DataFrame, size: int) -> np.ndarray:
    """How many documents hold a run of each slot: an upper bound for every run in it."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(FREQUENCY_SLOTS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(total, _slots(shingle_set(text, size)), 1)
        yield pd.DataFrame({"slot": np.flatnonzero(total), "n": total[total > 0]})

    found = np.zeros(FREQUENCY_SLOTS, np.int64)
    counted = docs.select("text").mapInPandas(count, "slot int, n bigint").groupBy("slot").agg(F.sum("n").alias("n"))
    table = counted.toPandas()
    found[table["slot"]] = table["n"]
    return found


def prefix_length(n: int, similarity: int) -> int:
    """Runs of a set of ``n`` of which one is shared with every set similar enough."""
    return n + similarity * -n // 100 + 1


def parity_bits(runs: np.ndarray) -> bytes:
    """Whether an odd number of the runs falls on each bit; the number of bits is a power of two."""
    bits = 1 << max(3, (PARITY_BITS * len(runs) - 1).bit_length())
    return np.packbits(np.bincount((runs % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """A lower bound, from their parity bits, for the number of runs that only one of two sets has."""
    shorter = min(len(a), len(b))
    folded = [np.bitwise_xor.reduce(np.frombuffer(x, np.uint8).reshape(-1, shorter)) for x in (a, b)]
    return int(np.unpackbits(folded[0] ^ folded[1]).sum())


def _prefixes(docs: DataFrame, size: int, similarity: int, frequencies: np.ndarray) -> DataFrame:
    """doc_id, n_shingles, digest of the set, prefix runs in order, and parity bits of the set."""
    @F.pandas_udf("n_shingles bigint, digest binary, prefix array<bigint>, parity binary")
    def prefixes(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            runs = shingle_set(text, size)
            if not len(runs):
                rows.append((0, None, None, None))
                continue
            rare_first = np.lexsort((runs, frequencies[_slots(runs)]))[:prefix_length(len(runs), similarity)]
            rows.append((len(runs), blake2b(runs.tobytes(), digest_size=16).digest(),
                         runs[rare_first].view(np.int64), parity_bits(runs)))
        return pd.DataFrame(rows, columns=["n_shingles", "digest", "prefix", "parity"])
    return docs.select("doc_id", prefixes("text").alias("p")).select("doc_id", "p.*")


def _needed(similarity: int) -> Column:
    """Runs that two sets of n_a and n_b must share."""
    return F.ceil(similarity * (F.col("n_a") + F.col("n_b")) / F.lit(100 + similarity))


def _possible(similarity: int) -> Column:
    """Length and positional filter for documents a and b that share the runs at at_a and at_b."""
    left = F.least(F.col("n_a") - F.col("at_a"), F.col("n_b") - F.col("at_b"))
    return (100 * F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b")) & (left >= _needed(similarity))


def _of_pairs(values: DataFrame, pairs: DataFrame) -> DataFrame:
    """The rows of ``values`` whose id is in a pair; if the ids can be broadcast, no others are shuffled."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("__id")).distinct().checkpoint()
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    return values.join(ids, F.col("id") == F.col("__id"), "left_semi")


def _verified(docs: DataFrame, pairs: DataFrame, classes: DataFrame, size: int) -> DataFrame:
    """The pairs (a, b) that are similar enough: by parity bits first, then on full sets.

    ``a`` may be the first document of a huge group. Its text is copied once per ``part``, so
    that its partners meet it in several tasks.
    """
    @F.pandas_udf("bigint")
    def differences(of_a: pd.Series, of_b: pd.Series) -> pd.Series:
        return pd.Series([least_difference(a, b) for a, b in zip(of_a, of_b)], dtype="int64")

    @F.pandas_udf("bigint")
    def shared_runs(of_a: pd.Series, of_b: pd.Series) -> pd.Series:
        shared, last, runs = [], None, shingle_set(None, size)
        for a, b in zip(of_a, of_b):
            if a != last:       # the partners of one document mostly follow each other
                last, runs = a, shingle_set(a, size)
            shared.append(len(np.intersect1d(runs, shingle_set(b, size), assume_unique=True)))
        return pd.Series(shared, dtype="int64")

    def with_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
        values = _of_pairs(values, pairs)
        first = values.toDF("a", "of_a").join(pairs.select("a", "part").distinct(), "a")
        return pairs.join(values.toDF("b", "of_b"), "b").join(first, ["a", "part"])

    near = (with_values(pairs, classes.select("id", "parity")).where(differences("of_a", "of_b") <= F.col("may_differ"))
            .select("a", "b", "part", "needed").checkpoint())
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    return with_values(near, texts).where(shared_runs("of_a", "of_b") >= F.col("needed")).select("a", "b")


def _links(docs: DataFrame, classes: DataFrame, size: int, similarity: int) -> DataFrame:
    """(node, component) of all documents in ``classes`` that are linked to another."""
    runs = classes.select("id", "n", F.posexplode("prefix").alias("at", "run"))
    of_run = Window.partitionBy("run")
    grouped = (runs.select("*", F.min(F.struct("at", "id", "n")).over(of_run).alias("hub"),
                           F.count(F.lit(1)).over(of_run).alias("members"))
               .where("members > 1 AND id <> hub.id").checkpoint())

    pair_limits = (F.first(_needed(similarity)).alias("needed"),
                   F.first(F.col("n_a") + F.col("n_b") - 2 * _needed(similarity)).alias("may_differ"))
    part = F.pmod(F.xxhash64("b"), F.ceil(F.col("members") / GROUP_TASK_ROWS))
    first = (grouped.select(F.col("hub.id").alias("a"), F.col("hub.n").alias("n_a"), F.col("hub.at").alias("at_a"),
                            F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("at").alias("at_b"), "members")
             .where(_possible(similarity)).groupBy("a", "b")
             .agg(F.max("members").alias("members"), *pair_limits)
             .select("a", "b", "needed", "may_differ", part.alias("part")).checkpoint())
    links = _verified(docs, first, classes, size).checkpoint()
    found = connected_components(links, "a", "b")

    placed = (grouped.join(found, grouped["id"] == found["node"], "left")
              .select("run", "id", "n", "at", "members", F.coalesce("component", "id").alias("component"))
              .repartition("run"))
    size_here = F.count(F.lit(1)).over(Window.partitionBy("run", "component"))
    still_open = (placed.withColumn("size", size_here)
                  .select("*", F.max(F.struct("size", "component")).over(of_run)["component"].alias("largest"),
                          F.count(F.lit(1)).over(of_run).alias("in_run"))
                  .where("size < in_run").drop("size", "in_run").checkpoint())
    tasks = F.ceil(F.col("members") / GROUP_TASK_ROWS)
    ones = still_open.select("run", F.pmod(F.xxhash64("id"), tasks).alias("task"), F.col("id").alias("a"),
                             F.col("n").alias("n_a"), F.col("at").alias("at_a"), F.col("component").alias("of_a"),
                             (F.col("component") != F.col("largest")).alias("outside"))
    others = (still_open.where("component <> largest")
              .select("run", F.explode(F.sequence(F.lit(0).cast("bigint"), tasks - 1)).alias("task"), F.col("id").alias("b"),
                      F.col("n").alias("n_b"), F.col("at").alias("at_b"), F.col("component").alias("of_b")))
    pair = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    pairs = (ones.join(others, ["run", "task"]).where((F.col("of_a") != F.col("of_b")) & _possible(similarity))
             .where("NOT outside OR a < b")      # two documents outside meet twice
             .groupBy(*pair).agg(*pair_limits))
    untried = pairs.join(first.select(*pair), ["a", "b"], "left_anti").withColumn("part", F.lit(0)).checkpoint()
    more = _verified(docs, untried, classes, size)
    return connected_components(links.union(more), "a", "b")


def join_similar(docs: DataFrame, size: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id.

    Documents are linked when their sets of runs of ``size`` words overlap by at least
    ``similarity`` per cent of their union; ``component_id`` is the smallest doc_id reachable
    over links. A text with fewer words is one run whole. Null and empty texts have no runs
    and are linked with nothing, nor are rows without a doc_id. Rows that share a doc_id are
    each placed by their own text; texts known by the same doc_id count as linked.
    """
    shared_folder(docs.sparkSession)
    bound_text_batches(docs.sparkSession)
    prefixes = _prefixes(docs, size, similarity, run_frequencies(docs, size)).checkpoint()
    linkable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    classes = (prefixes.where(linkable).groupBy("digest")
               .agg(F.min(F.struct(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "prefix", "parity")).alias("m"),
                    F.count(F.lit(1)).alias("copies"))
               .select("digest", "copies", "m.*").checkpoint())
    groups = _links(docs, classes, size, similarity)
    firsts = classes.join(groups, classes["id"] == groups["node"], "left").select(
        "digest", "copies", F.coalesce("component", "id").alias("component_id")).checkpoint()

    # The copies of the most frequent texts stay where they lie; few rows are left for any one class.
    frequent = firsts.orderBy(F.desc("copies"), "digest").limit(LARGE_CLASSES).drop("copies")
    placed = prefixes.where(linkable).select("doc_id", "n_shingles", "digest").join(
        F.broadcast(frequent), "digest", "left").select("digest", "doc_id", "n_shingles", "component_id")
    rest = (placed.where("component_id IS NULL").drop("component_id")
            .join(firsts.select("digest", "component_id"), "digest"))
    alone = prefixes.where(~linkable).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return placed.where("component_id IS NOT NULL").union(rest).drop("digest").union(alone)
