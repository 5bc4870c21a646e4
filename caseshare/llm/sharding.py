"""Placing documents on shards by weighted hash draws down a tree of regions and racks.

At every level a document draws one number per child, an exponential variate with the
child's weight as its rate, and descends into the smallest. A child is chosen in
proportion to its weight, and its draw depends on nothing but the document and the child,
so changing a weight moves documents only into or out of the subtree whose weight changed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Node:
    """A region, a rack or a shard. Shards carry a number and a weight, the others children."""

    name: str
    children: tuple[Node, ...] = ()
    shard: int = -1
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        """Own weight of a shard, or the sum over everything below."""
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def even_tree(regions: int, racks: int, shards: int) -> Node:
    """A tree of equal shards, numbered from 0: ``shards`` in each rack, ``racks`` in each region."""
    def rack(region: int, number: int) -> Node:
        first = (region * racks + number) * shards
        return Node(f"region{region}/rack{number}",
                    tuple(Node(f"shard{n}", shard=n) for n in range(first, first + shards)))
    return Node("root", tuple(Node(f"region{r}", tuple(rack(r, k) for k in range(racks))) for r in range(regions)))


def with_shard(tree: Node, weight: float = 1.0) -> Node:
    """The tree with one more shard, in a region of its own.

    Only the root's choice changes, and only towards the new region, so the new shard
    takes its documents from the others and no document moves between those.
    """
    def count(node: Node) -> int:
        return sum(map(count, node.children)) if node.children else 1
    number = count(tree)
    shard = Node(f"shard{number}", shard=number, own_weight=weight)
    region = Node(f"region-of-{number}", (Node(f"region-of-{number}/rack", (shard,)),))
    return Node(tree.name, (*tree.children, region))


def _literal(node: Node, depth: int) -> Column:
    fields = [F.lit(node.name).alias("name"), F.lit(float(node.weight)).alias("weight")]
    if depth:
        return F.struct(*fields, F.array(*(_literal(c, depth - 1) for c in node.children)).alias("children"))
    return F.struct(*fields, F.lit(node.shard).alias("shard"))


def _draw(key: Column, name: Column, weight: Column) -> Column:
    """Exponential variate of rate ``weight``, fixed by key and name; infinite for weight 0."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, name), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return F.when(weight > 0, -F.log(uniform) / weight).otherwise(F.lit(float("inf")))


def _descend(key: Column, children: Column, keep: str) -> Column:
    draws = F.transform(children, lambda c: F.struct(
        _draw(key, c["name"], c["weight"]).alias("draw"), c["name"].alias("name"), c[keep].alias(keep)))
    return F.array_min(draws)[keep]


def place(docs: DataFrame, tree: Node, key: str = "doc_id", name: str = "shard") -> DataFrame:
    """Add ``name``, the shard number of each row, from ``key`` and the tree alone.

    Rows with equal keys share a shard, null keys too; the texts don't matter. The rows
    are neither shuffled nor counted.
    """
    regions = F.array(*(_literal(region, 2) for region in tree.children))
    return (docs
            .withColumn("__racks", _descend(F.col(key), regions, "children"))
            .withColumn("__shards", _descend(F.col(key), F.col("__racks"), "children"))
            .withColumn(name, _descend(F.col(key), F.col("__shards"), "shard"))
            .drop("__racks", "__shards"))
