"""Gapless row numbers inside groups of any size, and repeatable samples by key."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that meet in one task when a group is numbered; larger groups use more buckets.
BUCKET_ROWS = 50_000


def number_within(df: DataFrame, group: str, key: str, name: str, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Add ``name``: 0, 1, 2 and so on within each value of ``group``, without gaps.

    A group may hold most of the table, so its rows are dealt into buckets by a hash of
    ``key`` and numbered bucket by bucket; each bucket starts where the ones before it
    end. Only the bucket sizes, one row per group and bucket, are summed in one place.
    Null groups and null keys count as values of their own. Rows with equal keys get
    neighbouring numbers in no fixed order.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(4 * partitions, df.count() // bucket_rows + 1)
    return _numbered(df.withColumn("__bucket", F.pmod(F.xxhash64(key), F.lit(buckets))), group, key, name)


def number_as_stored(df: DataFrame, group: str, key: str, name: str, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Like :func:`number_within`, but in the order in which the rows lie in the files read.

    Files go by the part number in their names, which follows the order of a sorted write.
    Rows that don't come straight from files have no such order and are numbered by ``key``.
    """
    try:
        stored = df.select("*", df.metadataColumn("_metadata").alias("__file"))
    except AnalysisException:
        return number_within(df, group, key, name, bucket_rows)
    part = F.regexp_extract("__file.file_name", r"part-(\d+)", 1).try_cast("bigint")
    row = F.col("__file.row_index")
    bucket = F.struct(part.alias("part"), F.col("__file.file_name").alias("file"),
                      F.floor(row / bucket_rows).alias("rows"))
    dealt = stored.withColumn("__bucket", bucket).withColumn("__row", row).drop("__file")
    return _numbered(dealt, group, "__row", name).drop("__row")


def _numbered(dealt: DataFrame, group: str, key: str, name: str) -> DataFrame:
    """Number the rows of each group bucket by bucket, in the order of ``__bucket`` and ``key``."""
    sizes = dealt.groupBy(F.col(group).alias("__group"), F.col("__bucket").alias("__of")).agg(
        F.count(F.lit(1)).alias("__size"))
    before = Window.partitionBy("__group").orderBy("__of").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("__group", "__of", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__start"))
    inside = Window.partitionBy(group, "__bucket").orderBy(key)
    numbered = dealt.withColumn("__place", F.row_number().over(inside) - 1)
    at = F.col(group).eqNullSafe(F.col("__group")) & F.col("__bucket").eqNullSafe(F.col("__of"))
    return (numbered.join(starts, at)
            .withColumn(name, F.col("__start") + F.col("__place"))
            .drop("__bucket", "__place", "__group", "__of", "__start"))


def sampled(key: str, rate: float) -> Column:
    """Whether a row belongs to a repeatable sample of about ``rate`` of the keys."""
    scale = 1 << 30
    return F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(scale)) < int(min(rate, 1.0) * scale)
