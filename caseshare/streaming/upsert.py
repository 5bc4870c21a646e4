"""A stored state-by-group case count table, merged batch by batch.

Each batch of newly released case rows is reduced to eligible counts and the latest
release time per (state, group) -- a partial aggregate, so the merge touches a few
hundred rows whatever the batch size -- and merged into the stored table with a full
outer join. The store records which batches it has merged: merging a batch again changes
nothing, and a stream restarted after a stop replays its last batch harmlessly. Every feed
that is merged has a name and belongs to one checkpoint, so that two feeds never pass for
each other and a feed whose checkpoint was lost isn't counted twice.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from caseshare.functions.keys import state_of_fips
from caseshare.plans.compare import grouped_cases
from caseshare.session import path_exists, read_text, write_text
from caseshare.streaming.source import MAX_BATCH_BYTES, case_stream
from caseshare.streaming.store import VersionedTable

STATE_COUNT_SCHEMA = StructType([
    StructField("state", LongType()), StructField("sex_race", StringType()),
    StructField("n", LongType()), StructField("last_release", TimestampType())])


def batch_state_counts(cases: DataFrame) -> DataFrame:
    """Eligible counts and latest release per (state, group) of one batch of case rows.

    The state is the county key floor-divided by 1000; rows without a county key have no
    state and are left out.
    """
    rows = grouped_cases(cases).where(F.col("county_fips_code").isNotNull())
    return (rows.groupBy(state_of_fips("county_fips_code").alias("state"), "sex_race")
            .agg(F.count(F.lit(1)).alias("n"), F.max("release_ts").alias("last_release")))


def merge_counts(stored: DataFrame, increment: DataFrame) -> DataFrame:
    """Add an increment's counts to the stored ones and keep the later release time."""
    s, i = stored.alias("s"), increment.alias("i")
    joined = s.join(i, (F.col("s.state") == F.col("i.state")) & (F.col("s.sex_race") == F.col("i.sex_race")),
                    "full_outer")
    return joined.select(
        F.coalesce(F.col("s.state"), F.col("i.state")).alias("state"),
        F.coalesce(F.col("s.sex_race"), F.col("i.sex_race")).alias("sex_race"),
        (F.coalesce(F.col("s.n"), F.lit(0)) + F.coalesce(F.col("i.n"), F.lit(0))).cast("bigint").alias("n"),
        F.greatest(F.col("s.last_release"), F.col("i.last_release")).alias("last_release"))


class StateCountStore:
    """The stored state-by-group count table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = VersionedTable(spark, path)

    def read(self, version: int | None = None) -> DataFrame:
        """The stored counts, empty before the first merge."""
        current = self.table.read(STATE_COUNT_SCHEMA, version)
        return self.spark.createDataFrame([], STATE_COUNT_SCHEMA) if current is None else current

    def merge(self, cases: DataFrame, batch: str | int) -> bool:
        """Merge one batch of case rows; returns False when the batch was merged before.

        If another writer commits meanwhile, the merge is done again on top of its result.
        """
        batch = str(batch)
        while not self.table.is_committed(batch):
            version = self.table.latest_version()
            merged = merge_counts(self.read(version), batch_state_counts(cases))
            if self.table.commit_batch(merged, batch, version):
                return True
        return False

    def claim_feed(self, feed: str, query_id: str | None) -> None:
        """Tie a feed to the streaming query that merges it; an error if it has another.

        ``query_id`` is None for a query that hasn't started yet.
        """
        path = f"{self.table.path}/_feeds/{feed}"
        if not path_exists(self.spark, path):
            if query_id:
                write_text(self.spark, path, query_id)
        elif read_text(self.spark, path) != query_id:
            raise RuntimeError(f"feed {feed!r} was merged with another checkpoint; restore that checkpoint, "
                               "or start a new store, to count its rows once")


def _query_id(spark: SparkSession, checkpoint: str) -> str | None:
    """The id that Spark gave the query with this checkpoint, or None before its first start."""
    path = f"{checkpoint.rstrip('/')}/metadata"
    return json.loads(read_text(spark, path))["id"] if path_exists(spark, path) else None


def run_state_upsert(spark: SparkSession, cases_path: str, store_path: str, checkpoint: str,
                     feed: str = "cases", max_bytes_per_trigger: int = MAX_BATCH_BYTES,
                     available_now: bool = True):
    """Merge every new micro-batch of case files into the store; returns the query.

    Batches are known by ``feed`` and the stream's batch ids, which its checkpoint keeps
    stable across restarts, so a replayed batch is recognised and skipped. Give each
    stream that merges into the store a feed name of its own.
    """
    store = StateCountStore(spark, store_path)
    store.claim_feed(feed, _query_id(spark, checkpoint))
    stream = case_stream(spark, cases_path, max_bytes_per_trigger, extra=("release_ts",))

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.claim_feed(feed, _query_id(spark, checkpoint))
        store.merge(batch, f"{feed}.{batch_id}")

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
