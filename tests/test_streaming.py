"""Streams converge to the batch answer, survive a restart, and never count a batch twice."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from caseshare.plans.cases import completed_group_counts
from caseshare.sources.cases import analysis_columns
from caseshare.sources.tables import read_table
from caseshare.streaming.upsert import StateCountStore, run_state_upsert
from tests.helpers import CASE_SCHEMA, case_rows


def _split_cases(spark, base, parts: int) -> tuple[str, list]:
    """Copy the case table into ``parts`` files, in release order, in a new folder."""
    folder = tempfile.mkdtemp(prefix="caseshare-stream-")
    cases = read_table(spark, base, "case_reports")
    slices = cases.withColumn("__slice", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("release_ts")))
    paths = []
    for i in range(1, parts + 1):
        p = os.path.join(folder, f"part{i}")
        slices.where(F.col("__slice") == i).drop("__slice").coalesce(1).write.parquet(p)
        paths.append(p)
    return folder, paths


def _land(paths, upto: int, inbox: str) -> None:
    """Move the first ``upto`` prepared files into the stream's input folder."""
    for p in paths[:upto]:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                target = os.path.join(inbox, f"{os.path.basename(p)}-{name}")
                if not os.path.exists(target):
                    os.link(os.path.join(p, name), target)


def _counted(rows) -> list[tuple]:
    """Eligible cases with a county per (state, group), counted row by row."""
    codes = {"White": "WA", "Black": "BA", "Asian": "AA", "American Indian/Alaska Native": "IA",
             "Native Hawaiian/Other Pacific Islander": "NA", "Multiple/Other": "TOM"}
    seen: dict[tuple, list] = {}
    for r in rows:
        if (r.sex in ("Male", "Female") and r.race in codes and r.county_fips_code is not None
                and r.age_group not in (None, "0 - 17 years")):
            key = (r.county_fips_code // 1000, f"{codes[r.race]}_{r.sex.upper()}")
            seen.setdefault(key, []).append(r.release_ts)
    return sorted((*key, len(times), max(times)) for key, times in seen.items())


def test_upsert_skips_repeated_batches_and_matches_batch_counts(spark, sf0001):
    _, paths = _split_cases(spark, sf0001, 3)
    store = StateCountStore(spark, os.path.join(tempfile.mkdtemp(prefix="caseshare-store-"), "store"))
    batches = [analysis_columns(spark.read.parquet(p), ["release_ts"]) for p in paths]
    assert [store.merge(b, n) for b, n in zip((*batches, batches[1]), ("b1", "b2", "b3", "b2"))] == [True] * 3 + [False]
    assert sorted(tuple(r) for r in store.read().collect()) == _counted(read_table(spark, sf0001, "case_reports").collect())


def _cases(spark, folder: str, n: int) -> None:
    """Add a file of ``n`` eligible cases of one county and group."""
    rows = case_rows(36001, "WA_MALE", n)
    spark.createDataFrame(rows, CASE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_two_feeds_add_up_and_a_lost_checkpoint_is_refused(spark):
    work = tempfile.mkdtemp(prefix="caseshare-feeds-")
    store = f"{work}/store"
    for feed, n in (("east", 3), ("west", 5)):
        _cases(spark, f"{work}/{feed}", n)
        run_state_upsert(spark, f"{work}/{feed}", store, f"{work}/ck-{feed}", feed=feed).awaitTermination()
    assert [r.n for r in StateCountStore(spark, store).read().collect()] == [8]
    with pytest.raises(RuntimeError, match="another checkpoint"):
        run_state_upsert(spark, f"{work}/east", store, f"{work}/ck-new", feed="east")
    _cases(spark, f"{work}/east", 1)
    run_state_upsert(spark, f"{work}/east", store, f"{work}/ck-east", feed="east").awaitTermination()
    assert [r.n for r in StateCountStore(spark, store).read().collect()] == [9]
