"""The pipeline from raw documents to shards. Documents with fixed texts are made up for the tests."""

from __future__ import annotations

import pytest

import corpus_pipeline
from caseshare.llm import decontamination, mixing
from caseshare.sources.tables import read_table


def slots_by_shard(rows):
    found = {}
    for r in rows:
        found.setdefault(r.shard, []).append(r.slot)
    return found


def test_pipeline_on_odd_documents(spark, odd):
    docs = read_table(spark, odd, "documents")
    done = corpus_pipeline.run(spark, odd)
    assert done.columns == [*docs.columns, "shard", "slot"]
    rows = done.collect()
    assert rows and all(sorted(s) == list(range(len(s))) for s in slots_by_shard(rows).values())
    texts = [r.text for r in rows]
    assert len(set(texts)) == len(texts)
    left = decontamination.contamination(done, read_table(spark, odd, "benchmark"))
    assert left.where("contaminated").count() == 0


def test_every_shard_keeps_the_mixed_order(spark, tmp_path):
    docs = spark.createDataFrame([(i, "words", "big" if i % 5 else "small") for i in range(3000)],
                                 "doc_id bigint, text string, source string")
    path = str(tmp_path / "mixed")
    corpus_pipeline.mix_sources(spark, docs, "").write.parquet(path)
    places = {r.doc_id: r.position for r in mixing.interleave(docs, mixing.tempered_weights(docs)).collect()}
    rows = corpus_pipeline.assign_shards(spark, spark.read.parquet(path), "").collect()
    assert len(rows) == 3000
    for shard in slots_by_shard(rows):
        order = [places[r.doc_id] for r in sorted((r for r in rows if r.shard == shard), key=lambda r: r.slot)]
        assert order == sorted(order)


def test_stages_take_a_table_without_rows(spark, odd):
    docs = read_table(spark, odd, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd).count() == 0


def test_unusual_columns_keep_their_values_and_clashing_ones_are_refused(spark, odd, tmp_path):
    docs = read_table(spark, odd, "documents").selectExpr("*", "doc_id * 2 AS `a.b`", "doc_id + 1 AS position", "'b' AS block")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    read_table(spark, odd, "benchmark").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert rows and all((r["a.b"], r.position, r.block) == (2 * r.doc_id, r.doc_id + 1, "b") for r in rows)
    taken = str(tmp_path / "taken")
    docs.withColumn("Slot", docs.doc_id).write.parquet(f"{taken}/documents.parquet")
    with pytest.raises(ValueError, match="slot"):
        corpus_pipeline.run(spark, taken)
