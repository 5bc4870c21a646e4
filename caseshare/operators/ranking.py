"""Row numbering in a global order without moving all rows into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseshare.session import shared_folder

_POSITION_BITS = 33


def number_rows(df: DataFrame, order: Sequence[str | Column], name: str = "row_number") -> DataFrame:
    """Add ``name`` = 1..n following ``order``, computed in parallel.

    A window ``row_number()`` without a partition key funnels every row through one task.
    Here the rows are range-partitioned and sorted by ``order``; each row takes its
    position inside its sorted partition, and each partition the number of rows in the
    partitions before it. Only the per-partition sizes (one row per partition) are
    combined in a single place. The sorted, tagged rows are checkpointed to the shared
    folder so both uses of them see the same partitions, even after a lost executor.
    """
    shared_folder(df.sparkSession)
    tagged = (df.orderBy(*order)
              .withColumn("__id", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    tagged = (tagged
              .withColumn("__part", F.shiftright(F.col("__id"), _POSITION_BITS))
              .withColumn("__pos", F.col("__id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))))
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"))
    numbered = tagged.join(offsets, "__part")
    return (numbered
            .withColumn(name, F.col("__offset") + F.col("__pos") + 1)
            .drop("__id", "__part", "__pos", "__offset"))


# Rows per block of consecutive ranks in :func:`false_discovery_rate`; one block's rows
# meet in one task, so this bounds that task whatever the number of tests.
FDR_BLOCK_ROWS = 1 << 16


def false_discovery_rate(df: DataFrame, p_value: str, tie_order: Sequence[str | Column],
                         name: str = "q_value", block_rows: int = FDR_BLOCK_ROWS) -> DataFrame:
    """Add Benjamini-Hochberg adjusted p-values over every row with a non-null ``p_value``.

    With the m tested p-values ranked ascending (ties in ``tie_order``, which does not
    change the result), q at rank i is min(1, min over ranks j >= i of m p_j / j).
    Flagging the rows whose q is at most a level alpha keeps the expected share of false
    discoveries among the flagged rows at or below alpha (for independent tests). Rows
    with a null p-value get a null q.

    All rows are ranked once by :func:`number_rows` (null p-values last), which also
    materialises ``df``. The running minimum from the largest rank down is taken within
    blocks of ``block_rows`` consecutive ranks, each in its own task; every block also
    takes the smallest value of the blocks after it from a table of one row per block,
    broadcast because its size is the number of rows / ``block_rows``.
    """
    p = F.col(p_value)
    ranked = number_rows(df, [p.asc_nulls_last(), *tie_order], "__rank")
    ranked = (ranked
              .withColumn("__block", F.floor((F.col("__rank") - 1) / F.lit(block_rows)).cast("bigint"))
              .withColumn("__u", p / F.col("__rank")))
    blocks = ranked.groupBy("__block").agg(F.min("__u").alias("__block_min"),
                                           F.max(F.when(p.isNotNull(), F.col("__rank"))).alias("__block_m"))
    later = Window.orderBy(F.col("__block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.select("__block", F.min("__block_min").over(later).alias("__later_min"),
                           F.max("__block_m").over(everything).alias("__m"))
    within = Window.partitionBy("__block").orderBy(F.col("__rank").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = F.least(F.col("__suffix_min"), F.coalesce(F.col("__later_min"), F.col("__suffix_min")))
    adjusted = (ranked
                .withColumn("__suffix_min", F.min("__u").over(within))
                .join(blocks, "__block")
                .withColumn(name, F.when(p.isNotNull(), F.least(F.lit(1.0), F.col("__m") * running))))
    return adjusted.select(*df.columns, name)
