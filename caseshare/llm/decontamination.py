"""Finding benchmark passages in training documents.

Benchmark items are cut into windows of consecutive words. Every window of the documents
is looked up by hash among them, hits are verified word by word, and the hit words and
items are reported per document. :func:`remove_documents` then drops the documents, and
:func:`remove_passages` cuts the hit words out of them.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseshare.session import shared_folder

WINDOW = 10
# Distinct benchmark windows up to which they are broadcast: about 100 bytes each.
BROADCAST_WINDOWS = 300_000
# Hashes of more windows that are broadcast for one scan of the documents: about 40 bytes each.
BROADCAST_HASHES = 4_000_000

# Digits, lower-case ASCII letters and every character beyond ASCII make up words.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The characters between words in a text that still has its capitals.
_GAPS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def normalised_words(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; none for a null text."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, _BETWEEN_WORDS), "")


def _word_hashes(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _window_hash(word_hashes: Column) -> Column:
    """Hash of a window from the hashes of its words."""
    return F.xxhash64(word_hashes)


def _window_hashes(word_hashes: Column, length: int) -> Column:
    """The hash of every window of ``length`` words, in order."""
    starts = F.when(F.size(word_hashes) >= length, F.sequence(F.lit(1), F.size(word_hashes) - (length - 1)))
    return F.transform(F.coalesce(starts, F.array().cast("array<int>")),
                       lambda i: _window_hash(F.slice(word_hashes, i, length)))


def item_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(item_id, length, words) of every item window; items shorter than one are a window whole."""
    words = benchmark.select("item_id", normalised_words(F.col("text")).alias("all")).where(F.size("all") > 0)
    length = F.least(F.size("all"), F.lit(window))
    starts = F.explode(F.sequence(F.lit(1), F.size("all") - length + 1))
    return (words.select("item_id", "all", length.alias("length"), starts.alias("start"))
            .select("item_id", "length", F.slice("all", F.col("start"), F.col("length")).alias("words")).distinct())


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  broadcast_windows: int = BROADCAST_WINDOWS, broadcast_hashes: int = BROADCAST_HASHES) -> DataFrame:
    """Every occurrence of an item window: doc_id, text_hash, start, length, words.

    ``start`` counts the document's words from 1. ``text_hash`` tells apart rows that
    share a doc_id. Documents are scanned where they lie: up to ``broadcast_windows`` distinct
    windows are broadcast whole. Of more, the hashes are, in as many scans as it takes at
    ``broadcast_hashes`` each, and only places with a known hash are shuffled, to be verified.
    """
    wanted = item_windows(benchmark, window).select("length", "words").distinct()
    lengths = {r["length"]: r["n"] for r in wanted.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    wanted = wanted.select(F.col("length").alias("__length"), F.col("words").alias("__words"),
                           _window_hash(_word_hashes(F.col("words"))).alias("__hash"))
    read = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), normalised_words(F.col("text")).alias("all"))
    hashed = read.withColumn("hashes", _word_hashes(F.col("all")))
    by_length = F.explode(F.array(*(F.struct(F.lit(n).alias("length"), _window_hashes(F.col("hashes"), n).alias("at"))
                                    for n in sorted(lengths) or [window])))
    here = F.slice("all", F.col("place") + 1, F.col("__length"))
    windows = sum(lengths.values())
    if windows <= broadcast_windows:
        scanned = (hashed.select("doc_id", "text_hash", "all", by_length.alias("w"))
                   .select("doc_id", "text_hash", "all", F.posexplode("w.at").alias("place", "hash")))
        found = scanned.join(F.broadcast(wanted), (F.col("hash") == F.col("__hash")) & (here == F.col("__words")))
    else:
        scanned = (hashed.select("text_hash", by_length.alias("w"))
                   .select("text_hash", F.posexplode("w.at").alias("place", "hash")))
        scans = -(-windows // broadcast_hashes)
        known = [wanted.where(F.pmod("__hash", F.lit(scans)) == scan).select(F.col("__hash").alias("known")).distinct()
                 for scan in range(scans)]
        likely = reduce(DataFrame.union, [
            scanned.join(F.broadcast(some), F.col("hash") == F.col("known"), "left_semi") for some in known])
        hits = (likely.distinct().join(wanted, F.col("hash") == F.col("__hash"))
                .select(F.col("text_hash").alias("__text"), "place", "__length", "__words"))
        found = read.join(hits, (F.col("text_hash") == F.col("__text")) & (here == F.col("__words")))
    return found.select("doc_id", "text_hash", (F.col("place") + 1).alias("start"), F.col("__length").alias("length"),
                        F.col("__words").alias("words"))


def _hit_words(passages: DataFrame) -> DataFrame:
    """Distinct (doc_id, text_hash, position) inside passages."""
    stop = F.col("start") + F.col("length") - 1
    return passages.select("doc_id", "text_hash", F.explode(F.sequence("start", stop)).alias("position")).distinct()


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: n_words, n_hit (words inside passages), n_items, items_sha256, contaminated.

    ``items_sha256`` digests the comma-joined ids of the items found, sorted as text. Null
    and empty texts have no words; rows that share a doc_id are each judged by their own
    text; items without an id count as hits but aren't listed.
    """
    shared_folder(docs.sparkSession)
    passages = find_passages(docs, benchmark, window).checkpoint()
    keys = ["doc_id", "text_hash"]
    hit = _hit_words(passages).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_hit"))
    items = (passages.select(*keys, "words").distinct()
             .join(item_windows(benchmark, window).select("item_id", "words"), "words")
             .groupBy(F.col("doc_id").alias("__doc"), F.col("text_hash").alias("__text"))
             .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    of_hit = F.col("doc_id").eqNullSafe(F.col("__doc")) & (F.col("text_hash") == F.col("__text"))
    found = hit.join(items, of_hit).select("__doc", "__text", "n_hit", "items")
    read = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                       F.size(normalised_words(F.col("text"))).cast("bigint").alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("__doc")) & (F.col("text_hash") == F.col("__text"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("bigint")
    return read.join(found, same, "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def remove_documents(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents, all columns kept, without those that hold a benchmark passage."""
    found = find_passages(docs, benchmark, window).select(
        F.col("doc_id").alias("__doc"), F.col("text_hash").alias("__text")).distinct()
    same = docs["doc_id"].eqNullSafe(F.col("__doc")) & (F.xxhash64(docs["text"]) == F.col("__text"))
    return docs.join(found, same, "left_anti")


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """All documents, columns kept, with the words inside benchmark passages cut out of their texts.

    What follows a cut word, up to the next one, goes with it; the rest of the text stays as
    it was. Texts without a passage, null and empty ones among them, are unchanged.
    """
    shared_folder(docs.sparkSession)
    hit = _hit_words(find_passages(docs, benchmark, window))
    order = Window.partitionBy("doc_id", "text_hash").orderBy("position")
    runs = (hit.withColumn("run", F.col("position") - F.row_number().over(order))
            .groupBy("doc_id", "text_hash", "run").agg(F.min("position").alias("start"), F.max("position").alias("stop"))
            .groupBy(F.col("doc_id").alias("__doc"), F.col("text_hash").alias("__text"))
            .agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("__cuts")))
    same = docs["doc_id"].eqNullSafe(F.col("__doc")) & (F.xxhash64(docs["text"]) == F.col("__text"))
    words = F.regexp_extract_all(docs["text"], F.lit(f"[^{_GAPS}]+[{_GAPS}]*"), F.lit(0))
    # What is kept lies between the end of one cut and the start of the next.
    after = F.concat(F.array(F.lit(1)), F.transform("__cuts", lambda c: c["stop"] + 1))
    until = F.concat(F.transform("__cuts", lambda c: c["start"]), F.array(F.size("__words") + 1))
    kept = F.flatten(F.zip_with(after, until, lambda a, b: F.slice("__words", a, b - a)))
    lead = F.regexp_extract(docs["text"], rf"\A[{_GAPS}]*", 0)
    text = F.when(F.col("__cuts").isNull(), docs["text"]).otherwise(F.concat(lead, F.array_join(kept, "")))
    return (docs.join(runs, same, "left").withColumn("__words", F.when(F.col("__cuts").isNotNull(), words))
            .select(*(text.alias(c) if c == "text" else docs[f"`{c}`"] for c in docs.columns)))
