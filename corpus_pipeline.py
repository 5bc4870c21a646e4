"""From raw documents to sharded training data: five stages, each written and read again."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from caseshare.llm import decontamination, mixing, near_duplicates, numbering, quality, sharding
from caseshare.llm.jobs import SHARDS
from caseshare.session import new_output_path
from caseshare.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return decontamination.remove_documents(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in an order that holds each source at its target weight."""
    return mixing.in_mixed_order(docs, mixing.tempered_weights(docs))


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard of every document and its slot there.

    Slots follow the order of the stored documents, so each shard read by slot keeps the mix.
    """
    return numbering.number_as_stored(sharding.place(docs, SHARDS), "shard", "doc_id", "slot")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the sharded documents.

    Every stage's result is written below the shared folder, so a lost executor never
    costs more than the stage at hand.
    """
    docs = read_table(spark, sf_dir, "documents")
    taken = {"shard", "slot"} & {c.lower() for c in docs.columns}
    if taken:
        raise ValueError(f"the documents already have columns named {sorted(taken)}, which the last stage adds")
    for name, stage in STAGES:
        path = new_output_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
