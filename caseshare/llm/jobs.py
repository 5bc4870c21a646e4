"""The corpus jobs over a folder of tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseshare.llm import (decontamination, extraction, importance, language, mixing, near_duplicates, numbering,
                           quality, search, sharding, similarity_join, tokens, toxicity)
from caseshare.session import shared_folder
from caseshare.sources.tables import read_table

SHARDS = sharding.even_tree(regions=2, racks=3, shards=4)


def _fold(folds: int) -> Column:
    """Fold of a document, by its id alone, for holding out some from training."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether rules with estimated accuracies keep it."""
    shared_folder(spark)
    measured = quality.measure(read_table(spark, folder, "documents")).checkpoint()
    counts = [f"measures.{n}" for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return quality.judge(measured).select("doc_id", *counts, "base_failed", "kept", "quality")


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, without menus, adverts, comments and markup."""
    pages = read_table(spark, folder, "pages")
    return extraction.extract_pages(pages, extraction.fit_page_weights(pages))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens of a fixed vocabulary every document takes, to plan training budgets."""
    vocabulary = tokens.read_vocabulary(tokens.default_vocabulary_path())
    return tokens.count_tokens(read_table(spark, folder, "documents"), vocabulary)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many of their words."""
    return decontamination.contamination(read_table(spark, folder, "documents"),
                                         read_table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a third of them is held out from training."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", _fold(3) == 1)
    found = language.identify_languages(docs, language.fit_languages(docs.where("NOT held_out")))
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, and its shard if one more is added."""
    docs = read_table(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    placed = sharding.place(sharding.place(sized, SHARDS), sharding.with_shard(SHARDS), name="grown_shard")
    return numbering.number_within(placed, "shard", "doc_id", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles overlap by 85 per cent or more."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), size=3, similarity=85)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is; a quarter of the labels is held out from training."""
    docs = read_table(spark, folder, "documents")
    weights = toxicity.fit_toxicity(docs, read_table(spark, folder, "labels").where(_fold(4) != 2))
    return toxicity.score_toxicity(docs, weights).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a training order that holds each source at its target weight."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source")
    return mixing.interleave(docs, mixing.tempered_weights(docs)).select("doc_id", "source", "block", "position")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match every benchmark item best, to find what it may have been taken from."""
    return search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), k=20)


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn so that their words resemble those of the benchmark."""
    return importance.rank_by_importance(read_table(spark, folder, "documents"),
                                         read_table(spark, folder, "benchmark"), share=25)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by sets of three-word runs that overlap by 90 per cent or more."""
    return similarity_join.join_similar(read_table(spark, folder, "documents"), size=3, similarity=90)
