"""Near-duplicate documents by one-permutation MinHash, confirmed on full shingle sets."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .tables import store
from .words import blocks, hash_windows, hash_words, mix

#: Values of a signature, and how many of them a band joins. A pair at the similarity limit
#: of 0.75 shares no band once in 200,000 times.
BINS, ROWS = 128, 4

#: Edges up to this many (two ends of 48 bytes each) are broadcast to the shingle sets.
BROADCAST_EDGES = 500_000

#: Hubs that a bucket gets in a round after the first.
HUBS = 8

#: Hubs get another round while a round finds more than one link for so many classes; then all classes are compared.
CLASSES_PER_LINK = 10

#: 64-bit numbers that hold a set's marks. More of them rule out more pairs before their sets are read.
MARKS = 8

#: Classes of a bucket that one task compares with its hubs; larger buckets are spread over several tasks.
SPREAD = 4096


@lru_cache(maxsize=1)
def _detours() -> np.ndarray:
    """For each bin an own random order in which it asks the others for a value."""
    rng = np.random.default_rng(20)
    return np.array([rng.permutation(BINS) for _ in range(BINS)])


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One signature row per non-empty set of 64-bit hashes.

    A single hash function deals a set over the bins and each keeps its minimum. An empty
    bin copies the first filled bin in its own random order, so that two sets still agree
    in a bin with a probability equal to their Jaccard similarity.
    """
    none = np.uint64(2**64 - 1)
    held = np.full((len(sets), BINS), none)
    if not sets:
        return held
    values, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    np.minimum.at(held, (row, values >> np.uint64(57)), values & np.uint64((1 << 57) - 1))
    full, order = held.copy(), _detours()
    for i in range(BINS):
        lack = np.flatnonzero((full == none).any(axis=1))
        if not len(lack):
            break
        full[lack] = np.where(full[lack] == none, held[lack][:, order[:, i]], full[lack])
    return full


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's ``size``-word runs, A-Z lower-cased.

    A text of fewer words is one run of all of them; a text without words has no run.
    """
    sets = []
    for _, part in blocks(texts):
        words = hash_words(part, lower=True)
        for a, b in zip(words.first[:-1], words.first[1:]):
            own = words.hashes[a:b]
            sets.append(np.unique(hash_windows(own, min(size, len(own)))) if len(own) else own)
    return sets


def marks(sets: list[np.ndarray]) -> np.ndarray:
    """One row of bits per set: whether an odd number of its hashes falls on each bit.

    A hash that only one of two sets holds changes one bit. So the sets differ in at least as
    many hashes as their marks differ in bits.
    """
    width = 64 * MARKS
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate([*sets, np.zeros(0, np.uint64)])
    held = np.bincount(row * width + (values % np.uint64(width)).astype(np.int64), minlength=len(sets) * width)
    return np.packbits((held & 1).astype(np.uint8)).view(np.int64).reshape(len(sets), MARKS)


def _describe(size: int):
    def run(batches):
        for batch in batches:
            sets = shingle_sets(batch.column(1), size)
            some = [s for s in sets if len(s)]
            bands = signatures(some).reshape(len(some), BINS // ROWS, ROWS)
            keys = np.broadcast_to(np.arange(1, BINS // ROWS + 1, dtype=np.uint64), bands.shape[:2])
            for i in range(ROWS):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, i])
            starts = np.concatenate([[0], np.cumsum([BINS // ROWS * bool(len(s)) for s in sets])])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s) if len(s) else None for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(keys.ravel().view(np.int64))),
                ],
                ["doc_id", "n_shingles", "same", "bands"],
            )

    return run


def _sets(size: int):
    def run(batches):
        for batch in batches:
            sets = [s for s in shingle_sets(batch.column(0), size) if len(s)]
            starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
            values = np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)
            found = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values))
            same = pa.array([xxhash.xxh3_128_digest(s) for s in sets], pa.binary())
            bits = pa.array(marks(sets).ravel())
            bits = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * MARKS, pa.int32()), bits)
            yield pa.RecordBatch.from_arrays([same, found, bits], ["same", "shingles", "marks"])

    return run


def _confirm(edges: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The edges whose full shingle sets are similar enough.

    Every edge calls for its two sets, so a set moves once per edge, and one with many edges
    is spread over the tasks of those edges. ``edges`` is read twice, so it should be stored.
    """
    ends = edges.select("a", "b", F.explode(F.array("a", "b")).alias("same"))
    if edges.count() <= BROADCAST_EDGES:
        ends = F.broadcast(ends)
    first = F.any_value(F.when(F.col("same") == F.col("a"), F.col("shingles")), F.lit(True))
    second = F.any_value(F.when(F.col("same") == F.col("b"), F.col("shingles")), F.lit(True))
    pair = sets.join(ends, "same").groupBy("a", "b").agg(first.alias("s"), second.alias("t"))
    pair = pair.withColumn("common", F.size(F.array_intersect("s", "t")))
    return pair.where(100 * F.col("common") >= percent * (F.size("s") + F.size("t") - F.col("common"))).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 75) -> DataFrame:
    """Group documents that share most of their shingles, directly or through others.

    Documents with equal shingle sets are one class from the start, so copies cost nothing
    further. The classes' MinHash bands name buckets. In each bucket all members are first
    compared with one hub only, each bucket with its own, which joins most copies with few pairs.
    A hub has then met the whole bucket and leaves it. While the members left are in several groups,
    the bucket gets a few more hubs. Once they find few links, all members of different groups are
    compared, however large the bucket. Pairs whose marks differ in too many bits can't be similar
    enough; only the others are confirmed on their full sets. So no link within a bucket is missed, and
    the pairs confirmed are few, however many texts share a template. Comparing the marks of a bucket
    whose texts stay apart still takes time in proportion to the square of its size.

    Args:
        docs: ``doc_id`` (any whole-number type) and ``text``; other columns are ignored.
        shingle_words: words of a shingle.
        percent: least Jaccard similarity of a link, in percent.

    Returns:
        One row per row of ``docs``: ``doc_id``, ``n_shingles`` (distinct), ``component_id``
        (smallest ``doc_id`` of the group) and ``kept`` (whether it is this document). A null,
        empty or blank text has no shingle and is alone in its group. Rows that repeat a
        ``doc_id`` with other texts are linked. A row without ``doc_id`` links the texts that
        resemble its own, but names no group: it is kept only if its group has no id at all.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    said = store(
        docs.mapInArrow(_describe(shingle_words), "doc_id long, n_shingles long, same binary, bands array<long>"),
        "signatures",
    )
    known = said.where("same IS NOT NULL")
    classes = known.select("same", "n_shingles", "bands").dropDuplicates(["same"])
    members = classes.select("same", "n_shingles", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = store(members.join(shared.select("bucket"), "bucket", "left_semi"), "buckets")
    # One document stands for each class; rows without an id are found by their text again.
    one = known.join(members.select("same").distinct(), "same", "left_semi").groupBy("same").agg(F.min("doc_id").alias("doc_id"))
    sets = store(
        docs.join(one, docs.doc_id.eqNullSafe(one.doc_id), "left_semi")
        .select("text")
        .mapInArrow(_sets(shingle_words), "same binary, shingles array<long>, marks array<long>"),
        "shingles",
    )

    repeated = known.groupBy("doc_id").agg(F.min("same").alias("a"), F.max("same").alias("b")).where("doc_id IS NOT NULL AND a < b")
    links = known.join(repeated, "doc_id").select("a", F.col("same").alias("b"))
    bits = sets.select("same", "marks").dropDuplicates(["same"])
    groups, turn, n_found, in_full = connected_components(links), 0, 0, False
    while not in_full:
        placed = members.join(groups.withColumnRenamed("node", "same"), "same", "left")
        placed = placed.select("bucket", "same", "n_shingles", F.coalesce("component", "same").alias("component"))
        order = F.xxhash64("same", "bucket")
        mixed = (
            placed.groupBy("bucket")
            .agg(F.count("*").alias("n"), F.min(order).alias("first"), F.min("component").alias("x"), F.max("component").alias("y"))
            .where("x < y")
            .select("bucket", "n", "first")
        )
        placed = store(placed.join(mixed, "bucket").join(bits, "same"), "mixed-buckets")
        left = placed.agg(F.count_distinct("same")).first()[0]
        if not left:
            break
        in_full = turn > 0 and n_found * CLASSES_PER_LINK <= left
        chosen = F.lit(in_full) | (order == F.col("first"))
        if turn:
            chosen |= F.pmod(F.xxhash64("same", "bucket", F.lit(turn)), F.col("n")) < HUBS - 1
        parts = F.floor(F.col("n") / SPREAD).cast("int")
        placed = placed.withColumn("is_hub", chosen).withColumn("part", F.pmod(F.hash("same"), parts + 1))
        hub = placed.where("is_hub").select(
            "bucket",
            F.explode(F.sequence(F.lit(0), parts)).alias("part"),
            F.struct("same", "n_shingles", "component", "marks").alias("hub"),
        )
        low, high = F.least("n_shingles", "hub.n_shingles"), F.greatest("n_shingles", "hub.n_shingles")
        differ = sum(F.bit_count(F.col("marks")[i].bitwiseXOR(F.col("hub.marks")[i])) for i in range(MARKS))
        edges = (
            placed.join(hub, ["bucket", "part"])
            .where((F.col("component") != F.col("hub.component")) & (100 * low >= percent * high))
            .where((100 + percent) * differ <= (100 - percent) * (low + high))
            .where(~F.col("is_hub") | (F.col("same") < F.col("hub.same")))
            .select(F.least("same", "hub.same").alias("a"), F.greatest("same", "hub.same").alias("b"))
            .distinct()
        )
        found = store(_confirm(store(edges, "candidates"), sets, percent), "links")
        n_found = found.count()
        if n_found:
            old = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
            groups = connected_components(old.union(found))
        members, turn = placed.where("NOT is_hub").select("same", "n_shingles", "bucket"), turn + 1

    placed = said.join(groups.withColumnRenamed("node", "same"), "same", "left")
    placed = placed.select("doc_id", "n_shingles", F.coalesce("component", "same").alias("component"))
    least = placed.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return placed.join(least, "component", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
