"""Interleaving sources at target weights by proportionate-fair scheduling.

Time runs in slots of one block of documents each. Block k of a source with share w of the
weights is released at k / w and due at (k + 1) / w. Of the blocks released before a slot ends,
the slot takes the one due first. Every deadline is then met, so at any slot each source is less
than one block away from its exact share. Once a source has run out, the others go on in the same
proportions to each other.

The schedule covers the whole table. So that it stays small, blocks grow with very large tables,
and sources smaller than one block, which can't be a block away from their shares, come as one.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseshare.llm.numbering import number_within
from caseshare.session import shared_folder

BLOCK_ROWS = 16         # documents in a block
MOST_BLOCKS = 1 << 18   # full blocks of a table; beyond, blocks hold more documents
_ROUNDING = 1e-9        # share of a slot by which releases may be off
_PRECISION = 1 << 53    # the largest weight, when weights are taken as whole numbers


def schedule(blocks: Sequence[int], weights: Sequence[float]) -> list[int]:
    """The source of each slot, until every source has had all its blocks.

    Sources without weight come last, at equal shares.
    """
    slots: list[int] = []
    weighted = [i for i, n in enumerate(blocks) if n and weights[i] > 0]
    for group, share in ((weighted, weights), ([i for i, n in enumerate(blocks) if n and not weights[i] > 0], None)):
        # Whole numbers, so that their sum stays exact as sources run out.
        largest = max((share[i] for i in group), default=1) if share else 1
        of = {i: max(1, round(share[i] / largest * _PRECISION)) if share else 1 for i in group}
        total = sum(of.values())
        waiting = [(0.0, i, 0) for i in group]          # release, source, block
        due: list[tuple[float, int, int]] = []          # deadline, source, block
        # Releases and deadlines count what a source of weight 1 would have got so far.
        now = 0.0
        while waiting or due:
            end = now + 1 / total
            while waiting and (waiting[0][0] < end - _ROUNDING / total or not due):
                _, i, k = heapq.heappop(waiting)
                heapq.heappush(due, ((k + 1) / of[i], i, k))
            _, i, k = heapq.heappop(due)
            slots.append(i)
            now = end
            if k + 1 < blocks[i]:
                heapq.heappush(waiting, ((k + 1) / of[i], i, k + 1))
            else:
                total -= of[i]
    return slots


def tempered_weights(docs: DataFrame, power: float = 0.5) -> DataFrame:
    """(source, weight) with target weights that follow each source's document count to ``power``.

    Powers below 1 lift small sources over their natural share. Rows without a source are one
    more source.
    """
    return docs.groupBy("source").agg((F.count(F.lit(1)) ** power).alias("weight"))


def _table(values: Sequence, type_name: str) -> Column:
    """Bounded values from the driver as rows, by position."""
    return F.posexplode(F.from_json(F.lit(json.dumps(values)), f"array<{type_name}>"))


def interleave(docs: DataFrame, weights: DataFrame, block_rows: int = BLOCK_ROWS,
               most_blocks: int = MOST_BLOCKS) -> DataFrame:
    """Add ``block`` and ``position``; sorted by position, the sources mix at their weights.

    ``weights`` has a positive target ``weight`` of any scale for each ``source``, null among
    them; sources without one come last. Within a source documents come in the order of a hash
    of ``doc_id``. Every row gets a position of its own. A table of more than ``most_blocks``
    blocks gets larger ones, so at most as many sources fill a block and visit the driver.
    """
    taken = {"block", "position"} & {c.lower() for c in docs.columns}
    if taken:
        raise ValueError(f"the documents already have columns named {sorted(taken)}")
    spark = docs.sparkSession
    shared_folder(spark)
    share = weights.groupBy(F.col("source").alias("__name")).agg(F.max("weight").cast("double").alias("weight"))
    counts = docs.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    sizes = (counts.join(share, F.col("source").eqNullSafe(F.col("__name")), "left")
             .select("source", "n", F.coalesce("weight", F.lit(0.0)).alias("weight")).checkpoint())
    rows = max(block_rows, -(-sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] // most_blocks))
    own = F.col("source").isNotNull() & (F.col("n") >= rows)
    large = sizes.where(own).orderBy("source").collect()
    small = sizes.where(~own).agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("weight"), F.lit(0.0))).first()

    counted, seen = [tuple(small), *((r["n"], r["weight"]) for r in large)], [0] * (len(large) + 1)
    turns = []
    for source in schedule([-(-n // rows) for n, _ in counted], [weight for _, weight in counted]):
        turns.append({"g": source, "turn": seen[source]})
        seen[source] += 1
    slots = spark.range(1).select(_table(turns, "struct<g: int, turn: bigint>").alias("__slot", "s")).select(
        "__slot", F.col("s.g").alias("__g"), F.col("s.turn").alias("__turn"))
    names = spark.range(1).select(_table([r["source"] for r in large], "string").alias("__at", "__name"))

    named = (docs.join(F.broadcast(names), F.col("source") == F.col("__name"), "left")
             .withColumn("__source", F.coalesce(F.col("__at") + 1, F.lit(0))).drop("__at", "__name"))
    dealt = number_within(named, "__source", "doc_id", "__row").withColumn("block", F.floor(F.col("__row") / rows))
    return (dealt.join(F.broadcast(slots), (F.col("__source") == F.col("__g")) & (F.col("block") == F.col("__turn")))
            .withColumn("position", F.col("__slot").cast("bigint") * rows + F.col("__row") % rows)
            .drop("__source", "__row", "__g", "__turn", "__slot"))


def in_mixed_order(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """The documents with their columns unchanged, sorted into the order of :func:`interleave`."""
    whole = docs.select("doc_id", "source", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"))
    return interleave(whole, weights).orderBy("position").select("document.*")
