"""Near-duplicate documents by MinHash banding, confirmed on the full shingle sets.

1. Every text becomes its set of word shingles. Texts with equal sets form a class, known
   by a 64-bit digest of the set, and only one document of each class goes on.
2. The set's minimum hashes are cut into bands; documents that agree in a band share a
   bucket. There are as many bands as it takes for a pair at the threshold to differ in all
   of them only once in 138,000: 25 bands of 6 for 0.85 similarity, 39 for 0.8.
3. In each bucket the document with the smallest digest is compared with the others. That
   joins most of a group of copies at a cost in proportion to its size.
4. Where a bucket still holds documents of several components, those outside the bucket's
   largest are compared with all others, so that no link between two copies is lost
   because neither resembles the first. Small buckets do so pair by pair; large ones are
   compared in blocks, from which only confirmed links come out.
5. Links give connected components; of each, the row with the smallest doc_id is kept.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseshare.llm.batches import bound_text_batches
from caseshare.llm.components import connected_components
from caseshare.llm.shingles import MinHash, mixed, shingle_set
from caseshare.session import shared_folder

SHINGLE_WORDS = 5
SIMILARITY = 80      # per cent
BAND_ROWS = 6
MISSED = 1 / 138_000         # chance that a pair at the threshold shares no band
PAIRED_BUCKET = 64           # members up to which a bucket is compared pair by pair
BLOCK_SHINGLES = 200_000     # shingles in a block of a larger bucket
BROADCAST_IDS = 2_000_000    # row keys, of 8 bytes, up to which they are broadcast
HUB_PARTNERS = 1_000         # documents compared with the same first document in one task
EQUAL_PARTS = 256            # parts into which the rows of equal texts are dealt


def band_count(similarity: int) -> int:
    """Bands in which all but ``MISSED`` of the pairs at the threshold agree at least once."""
    agree = (similarity / 100) ** BAND_ROWS
    return math.ceil(math.log(MISSED) / math.log1p(-agree)) if agree < 1 else 1


def _row_key() -> Column:
    """Tells apart rows with different texts under one doc_id."""
    return F.xxhash64("doc_id", "text")


def _digest(shingles: np.ndarray) -> int:
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _fingerprints(docs: DataFrame, size: int, bands: int) -> DataFrame:
    """doc_id, row key, place, n_shingles, id of the set, band keys and one byte of each minimum hash."""
    @F.pandas_udf("n_shingles bigint, digest bigint, bands array<bigint>, signature array<tinyint>")
    def fingerprint(texts: pd.Series) -> pd.DataFrame:
        minhash = MinHash(bands * BAND_ROWS)
        rows = []
        for text in texts:
            shingles = shingle_set(text, size)
            if not len(shingles):
                rows.append((0, 0, None, None))
                continue
            least = mixed(minhash.minima(shingles))
            keys = np.arange(bands, dtype=np.uint64)
            for column in least.reshape(bands, BAND_ROWS).T:
                keys = mixed(keys) + column
            rows.append((len(shingles), _digest(shingles),
                         keys.view(np.int64), (least >> np.uint64(56)).astype(np.uint8).view(np.int8)))
        return pd.DataFrame(rows, columns=["n_shingles", "digest", "bands", "signature"])
    made = docs.select("doc_id", _row_key().alias("row"), fingerprint("text").alias("f"))
    return made.select("doc_id", "row", F.monotonically_increasing_id().alias("place"), "f.n_shingles",
                       F.when(F.col("f.n_shingles") > 0, F.col("f.digest")).alias("id"), "f.bands", "f.signature")


def _shingles(docs: DataFrame, ids: DataFrame, members: DataFrame, size: int) -> DataFrame:
    """(id, shingles) of the classes in ``ids``, read again from the text of one member each."""
    @F.pandas_udf("id bigint, shingles array<bigint>")
    def shingles(texts: pd.Series) -> pd.DataFrame:
        sets = [shingle_set(t, size) for t in texts]
        return pd.DataFrame({"id": [_digest(s) for s in sets], "shingles": [s.view(np.int64) for s in sets]})
    rows = members.join(ids.distinct(), "id").select(F.col("row").alias("__row")).checkpoint()
    wanted = F.broadcast(rows) if rows.count() <= BROADCAST_IDS else rows
    texts = docs.join(wanted, _row_key() == F.col("__row"), "left_semi")
    # Else the null check of a later join on id is pushed below and makes every set twice.
    once = shingles.asNondeterministic()
    return texts.select(once("text").alias("s")).select("s.*").dropDuplicates(["id"])


def _alike(a: Column, b: Column, similarity: int) -> Column:
    """Whether two signatures may belong to linked sets: six standard deviations below the threshold."""
    share, hashes = similarity / 100, band_count(similarity) * BAND_ROWS
    least = share - 6 * (share * (1 - share) / hashes) ** 0.5
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) >= least * hashes


def _with_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """The pairs (a, b, part) with both documents' values as of_a and of_b.

    ``a`` may be the first document of a huge group; its value is copied once per ``part``,
    so that its partners meet it in several tasks.
    """
    first = values.toDF("a", "of_a").join(pairs.select("a", "part").distinct(), "a")
    return pairs.join(values.toDF("b", "of_b"), "b").join(first, ["a", "part"])


def _confirmed(docs: DataFrame, pairs: DataFrame, members: DataFrame, size: int, similarity: int) -> DataFrame:
    """The pairs (a, b, part) whose full shingle sets are similar enough, as (a, b)."""
    near = (_with_values(pairs, members.select("id", "signature"))
            .where(_alike(F.col("of_a"), F.col("of_b"), similarity)).select("a", "b", "part").checkpoint())
    sets = _shingles(docs, near.select(F.explode(F.array("a", "b")).alias("id")), members, size)
    shared = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - shared
    return _with_values(near, sets).where(100 * shared >= similarity * union).select("a", "b")


def _dealt(held: DataFrame) -> DataFrame:
    """Deal large buckets into pairs of blocks: ``home`` of all documents, ``guests`` of those outside.

    Every document meets every one outside exactly once. With few outside there is one block
    of guests, so the others aren't copied.
    """
    def blocks(shingles: Column) -> Column:
        return F.greatest(F.ceil(F.sum(shingles) / BLOCK_SHINGLES), F.lit(1))

    shingles = F.size("shingles")
    counts = held.groupBy("bucket").agg(blocks(shingles).alias("homes"),
                                        blocks(F.when(F.col("outside"), shingles).otherwise(0)).alias("parties"))
    home, party = (F.pmod(F.xxhash64("id"), F.col(n)) for n in ("homes", "parties"))

    def places(n: str, place: Callable[[Column], tuple[Column, Column]], guest: bool) -> Column:
        return F.transform(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1), lambda i: F.struct(
            place(i)[0].alias("home"), place(i)[1].alias("guests"), F.lit(guest).alias("guest")))
    stay = places("parties", lambda i: (home, i), False)
    visit = places("homes", lambda i: (i, party), True)
    at = F.explode(F.when(F.col("outside"), F.concat(stay, visit)).otherwise(stay))
    return held.join(counts, "bucket").select("bucket", "id", "component", "shingles", at.alias("at")).select(
        "bucket", "id", "component", "shingles", "at.*")


def _links_in_blocks(docs: DataFrame, rest: DataFrame, members: DataFrame, size: int, similarity: int) -> DataFrame:
    """Links between documents of different components in large buckets.

    ``rest`` has bucket, id, component and outside (not in the bucket's largest component).
    A bucket's documents are dealt into blocks of bounded size. Each task holds two blocks
    and returns, per document outside and component, the first link it finds.
    """
    held = rest.join(_shingles(docs, rest.select("id"), members, size), "id")

    def compare(both: pd.DataFrame) -> pd.DataFrame:
        rows, guests = both[~both["guest"]], both[both["guest"]]
        if rows.empty or guests.empty:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        ids, components = rows["id"].to_numpy(), rows["component"].to_numpy()
        sizes = np.array([len(s) for s in rows["shingles"]])
        values = np.concatenate(list(rows["shingles"]))
        order = np.argsort(values, kind="stable")
        values, owners = values[order], np.repeat(np.arange(len(ids)), sizes)[order]
        links = []
        for guest, own, mine in zip(guests["id"], guests["component"], guests["shingles"]):
            starts, stops = np.searchsorted(values, mine), np.searchsorted(values, mine, "right")
            shared = np.zeros(len(ids), np.int64)
            for start, stop in zip(starts, stops):
                shared[owners[start:stop]] += 1
            linked = 100 * shared >= similarity * (len(mine) + sizes - shared)
            linked &= components != own
            for j in np.unique(components[linked], return_index=True)[1]:
                links.append((guest, ids[np.flatnonzero(linked)[j]]))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return _dealt(held).groupBy("bucket", "home", "guests").applyInPandas(compare, "a bigint, b bigint")


def _judged(docs: DataFrame, size: int, similarity: int) -> DataFrame:
    """The columns of :func:`near_duplicates`, and each row's key as ``row``."""
    shared_folder(docs.sparkSession)
    bound_text_batches(docs.sparkSession)
    prints = _fingerprints(docs, size, band_count(similarity)).checkpoint()
    classes = (prints.where("id IS NOT NULL AND doc_id IS NOT NULL").groupBy("id")
               .agg(F.min(F.struct("doc_id", "row", "place", "bands", "signature")).alias("m"))
               .select("id", "m.*").checkpoint())
    member = classes.select(F.explode("bands").alias("bucket"), "id")
    buckets = member.groupBy("bucket").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("members")).where(
        "members > 1")
    shared = member.join(buckets, "bucket").checkpoint()

    stars = (shared.where("id <> hub").groupBy(F.col("hub").alias("a"), F.col("id").alias("b"))
             .agg(F.max("members").alias("members"))
             .select("a", "b", F.pmod(F.xxhash64("b"), F.ceil(F.col("members") / HUB_PARTNERS)).alias("part")))
    links = _confirmed(docs, stars, classes, size, similarity).checkpoint()
    groups = connected_components(links, "a", "b")

    placed = (shared.join(groups, shared["id"] == groups["node"], "left")
              .select("bucket", "id", "members", F.coalesce("component", "id").alias("component")))
    parts = placed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = parts.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("m"), F.count(F.lit(1)).alias("parts"))
    open_buckets = largest.where("parts > 1").select("bucket", F.col("m.component").alias("largest"))
    rest = (placed.join(open_buckets, "bucket")
            .withColumn("outside", F.col("component") != F.col("largest")).checkpoint())
    small = rest.where(F.col("members") <= PAIRED_BUCKET)
    one, two = small.alias("one"), small.where("outside").alias("two")
    pairs = (one.join(two, F.col("one.bucket") == F.col("two.bucket"))
             .where("one.component <> two.component")
             .select(F.least("one.id", "two.id").alias("a"), F.greatest("one.id", "two.id").alias("b")).distinct()
             .withColumn("part", F.lit(0)))
    more = _confirmed(docs, pairs.join(stars, ["a", "b"], "left_anti"), classes, size, similarity)
    large = _links_in_blocks(docs, rest.where(F.col("members") > PAIRED_BUCKET), classes, size, similarity)
    groups = connected_components(links.union(more).union(large), "a", "b")

    first = F.struct("doc_id", "row", "place")
    firsts = (groups.join(classes, groups["node"] == classes["id"]).groupBy(F.col("component").alias("__of"))
              .agg(F.min(first).alias("first")))
    linked = groups.join(firsts, F.col("component") == F.col("__of")).select("node", "first")
    found = (classes.join(linked, classes["id"] == linked["node"], "left")
             .select(F.col("id").alias("__id"), F.coalesce("first", first).alias("first")))
    # A text may be copied in a third of all rows, which then learn their group in several tasks.
    part = F.pmod(F.xxhash64("place"), F.lit(EQUAL_PARTS))
    parts = prints.where("id IS NOT NULL").select(F.col("id").alias("__id"), part.alias("__part")).distinct()
    return (prints.join(parts.join(found, "__id"), (prints["id"] == F.col("__id")) & (part == F.col("__part")), "left")
            .select("doc_id", "row", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"),
                    (F.col("doc_id").isNull() | F.coalesce(F.col("place") == F.col("first.place"), F.lit(True))
                     ).alias("kept")))


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id and kept.

    Documents are linked when their shingle sets overlap by at least ``similarity`` per
    cent of their union; ``component_id`` is the smallest doc_id reachable over links, and
    one row of each component is kept. Null and empty texts have no shingles and are linked
    with nothing, nor are rows without a doc_id; both are kept. Rows that share a doc_id are
    judged by their own text.
    """
    return _judged(docs, size, similarity).drop("row")


def keep_one(docs: DataFrame, size: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """One document of each group of near duplicates, with all its columns."""
    judged = _judged(docs, size, similarity).where("n_shingles > 0 AND doc_id IS NOT NULL")
    rows = (judged.groupBy(F.col("doc_id").alias("__doc"), F.col("row").alias("__row"))
            .agg(F.count(F.lit(1)).alias("n"), F.max("kept").alias("kept")).where("n > 1 OR NOT kept").checkpoint())
    same = (docs["doc_id"] == F.col("__doc")) & (F.xxhash64(docs["doc_id"], docs["text"]) == F.col("__row"))
    left = docs.join(rows, same, "left_anti")
    repeated = rows.where("kept")
    if repeated.isEmpty():
        return left
    return left.unionByName(docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))
