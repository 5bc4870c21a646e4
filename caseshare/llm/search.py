"""Ranked search for many queries at once, by best positions in lists ordered by impact.

Documents are cut into blocks, wherever Spark has put them. In a block every query term has a
list of its documents, the highest impact first. A query reads its lists from the top; each
document it meets is looked up in all of them at once, so its score is complete. The documents
not met yet lie behind the first place still unseen in every list, which bounds their scores
more tightly than the place read last. Once that bound is strictly below the k-th best score,
the block is done. The best of all blocks are then ranked together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseshare.llm.batches import bound_text_batches
from caseshare.llm.words import text_words
from caseshare.session import shared_folder

QUERY_BYTES = 16 << 20       # text of the queries that are searched for in one pass
BLOCK_POSTINGS = 4_000_000   # documents and terms in a block
FIRST_READ = 32              # places read of every list at first; doubled until the block is done
MERGED_TASKS = 256           # tasks whose best documents are merged before the last ranking


class Block:
    """Impact-ordered lists of a block of documents, with access by document."""

    def __init__(self, doc_ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int):
        order = np.lexsort((-impacts, terms))
        self.doc_ids, self.docs, self.impacts = doc_ids, docs[order], impacts[order]
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))
        keys = terms[order] * len(doc_ids) + self.docs
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]

    def _look_up(self, terms: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of every document in every term's list, and whether it is there."""
        keys = terms[:, None] * len(self.doc_ids) + docs
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.by_key[at], self.keys[at] == keys

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int,
             found: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best (scores, doc_ids) of this block and of those ``found`` before."""
        here = self.starts[terms] < self.starts[terms + 1]
        terms, weights = terms[here], weights[here]
        next_read, stops = self.starts[terms], self.starts[terms + 1]
        unseen = next_read.copy()
        met, seen = np.zeros(len(self.doc_ids), bool), np.zeros(len(self.docs), bool)
        scores, ids = found
        step = FIRST_READ
        while len(terms):
            bound = int((weights * np.where(unseen < stops, self.impacts[np.minimum(unseen, stops - 1)], 0)).sum())
            if bound == 0 or len(scores) >= k and bound < scores[k - 1]:
                break
            read = np.concatenate([self.docs[a:b] for a, b in zip(next_read, np.minimum(next_read + step, stops))])
            next_read, step = np.minimum(next_read + step, stops), 2 * step
            docs = np.unique(read[~met[read]])
            met[docs] = True
            places, there = self._look_up(terms, docs)
            seen[places[there]] = True
            scores = np.concatenate([scores, (weights[:, None] * self.impacts[places] * there).sum(axis=0)])
            ids = np.concatenate([ids, self.doc_ids[docs]])
            first = np.lexsort((ids, -scores))[:k]
            scores, ids = scores[first], ids[first]
            for i, (start, stop) in enumerate(zip(unseen, stops)):
                gap = seen[start:stop]
                unseen[i] = stop if gap.all() else start + gap.argmin()
        return scores, ids


def _blocks(batches: Iterator[pa.RecordBatch], n_docs: int, n_words: int, n_terms: int) -> Iterator[Block]:
    """Blocks of bounded size from (doc_id, n, terms, counts) rows."""
    held: list[pa.RecordBatch] = []

    def block() -> Block:
        table = pa.Table.from_batches(held).combine_chunks()
        terms, counts = (table[c].combine_chunks() for c in ("terms", "counts"))
        docs = np.repeat(np.arange(len(table)), np.diff(terms.offsets.to_numpy()))
        length = 75 + 25 * table["n"].to_numpy() * n_docs // n_words
        tf = counts.flatten().to_numpy().astype(np.int64)
        return Block(table["doc_id"].to_numpy(), docs, terms.flatten().to_numpy().astype(np.int64),
                     1_000_000_000 * tf // (1000 * tf + 12 * length[docs]), n_terms)

    postings = 0
    for batch in batches:
        held.append(batch)
        postings += len(batch.column("terms").flatten())
        if postings >= BLOCK_POSTINGS:
            yield block()
            held, postings = [], 0
    if postings:
        yield block()


def _firsts(found: DataFrame, k: int, *groups: str) -> DataFrame:
    order = Window.partitionBy("query", *groups).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_part(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """:func:`search` for items whose text fits into memory."""
    spark = docs.sparkSession
    rows = items.select("item_id", F.col("text").cast("binary").alias("text")).distinct().collect()
    queries: dict[object, Counter[bytes]] = {}
    for row in rows:
        queries.setdefault(row["item_id"], Counter()).update(text_words(row["text"]))
    known = {term: i for i, term in enumerate(sorted(set().union(*queries.values())))}

    @F.pandas_udf("n bigint, terms array<int>, counts array<int>")
    def count_terms(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            words = text_words(text)
            counts = Counter(map(known.get, words))
            counts.pop(None, None)
            found.append((len(words), list(counts), list(counts.values())))
        return pd.DataFrame(found, columns=["n", "terms", "counts"])

    counted = (docs.where("doc_id IS NOT NULL").select("doc_id", count_terms(F.col("text").cast("binary")).alias("c"))
               .select(F.col("doc_id").cast("bigint"), "c.*").where("n > 0").checkpoint())
    n_docs, n_words = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = {r["term"]: r["count"] for r in
               counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    gains = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(i, 0) + 1)))
                      for i in range(len(known))], np.int64)
    wanted = []
    for terms in queries.values():
        ids = np.array([known[t] for t in terms], np.int64)
        weights = gains[ids] * np.array(list(terms.values()), np.int64)
        wanted.append((ids[weights > 0], weights[weights > 0]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.empty(0, np.int64), np.empty(0, np.int64)
        best = [nothing] * len(wanted)
        for block in _blocks(batches, n_docs, n_words, len(known)):
            best = [block.best(terms, weights, k, found) for (terms, weights), found in zip(wanted, best)]
        for query, (scores, ids) in enumerate(best):
            yield pa.RecordBatch.from_pydict({"query": np.full(len(ids), query, np.int32), "doc_id": ids,
                                              "score": scores})

    found = (counted.mapInArrow(find, "query int, doc_id bigint, score bigint")
             .withColumn("part", F.floor(F.spark_partition_id() / MERGED_TASKS)))
    names = spark.createDataFrame(list(enumerate(queries)), items.select(F.lit(0).alias("query"), "item_id").schema)
    return (_firsts(_firsts(found, k, "part"), k).join(F.broadcast(names), "query")
            .select("item_id", "rank", "doc_id", "score"))


def search(docs: DataFrame, items: DataFrame, k: int = 20, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """The ``k`` best documents of every item: item_id, rank, doc_id and score.

    Terms are runs of digits, letters and characters beyond ASCII. Rare terms weigh more,
    repeats add less and less, and long documents need more of them. Only scores above 0
    count; equal scores are ranked by doc_id. Rows without a doc_id are left out. Rows that
    share an item_id are one item with the terms of all its different texts; items without
    terms find nothing. Items with more than ``query_bytes`` of text are searched for in
    several passes over the documents.
    """
    spark = docs.sparkSession
    shared_folder(spark)
    bound_text_batches(spark)
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = size // query_bytes + 1
    share = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    found = _search_part(docs, items.where(share == 0), k)
    for i in range(1, passes):
        found = found.union(_search_part(docs, items.where(share == i), k))
    return found
