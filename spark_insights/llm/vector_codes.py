"""Compressing vectors to a few bytes: each part of a vector is replaced by its nearest codebook entry."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import store

#: Vectors searched together. Each holds a mark per entry.
SEARCHED = 4096

#: Largest component after scaling; squared distances then fit 64 bits.
LARGEST = 1 << 26


class NeighbourLists:
    """For every entry of a codebook all entries, sorted by their distance from it."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        squared = np.array([((entries - entry) ** 2).sum(axis=1) for entry in entries]).reshape((len(entries),) * 2)
        self.order = np.argsort(squared, axis=1, kind="stable")
        self.gaps = np.take_along_axis(squared, self.order, axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest entry, ties to the lower index, and its squared distance.

        A vector walks down the list of the nearest entry it knows and moves on to the list of any
        that is nearer. Entries met before are marked and not compared again. What lies more than
        twice as far from the known entry as the vector itself can't be nearer, so the walk ends there.
        """
        found = [self._walk(vectors[at : at + SEARCHED]) for at in range(0, len(vectors), SEARCHED)]
        return tuple(np.concatenate([np.zeros(0, np.int64), *column]) for column in (zip(*found) if found else ((), ())))

    def _walk(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        count = len(self.entries)
        best = np.zeros(len(vectors), np.int64)
        distance = ((vectors - self.entries[0]) ** 2).sum(axis=1)
        met = np.zeros((len(vectors), count), bool)
        met[:, 0] = True
        place, walking = np.ones(len(vectors), np.int64), np.arange(len(vectors))
        while True:
            walking = walking[place[walking] < count]
            here = best[walking], place[walking]
            near = self.gaps[here] <= 4 * distance[walking]
            walking, entry = walking[near], self.order[here][near]
            if not len(walking):
                return best, distance
            place[walking] += 1
            new = ~met[walking, entry]
            some, entry = walking[new], entry[new]
            met[some, entry] = True
            own = ((vectors[some] - self.entries[entry]) ** 2).sum(axis=1)
            nearer = (own < distance[some]) | ((own == distance[some]) & (entry < best[some]))
            some = some[nearer]
            best[some], distance[some], place[some] = entry[nearer], own[nearer], 1


def _usable(vectors: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.withColumn("embedding", F.col("embedding").cast("array<double>")).where(finite & (F.size("embedding") > 0))


def _scaled(vectors: pa.Array, parts: int, scale: int) -> np.ndarray:
    """Whole-number vectors as (vector, part, component)."""
    whole = np.floor(vectors.flatten().to_numpy() * scale)
    if len(whole) and np.abs(whole).max() > LARGEST:
        raise ValueError(f"a vector has a component beyond {LARGEST // scale}")
    return whole.astype(np.int64).reshape(len(vectors), parts, -1)


def _sums(codebooks: np.ndarray, scale: int):
    """Per entry and component the sum over the parts nearest to it, and last how many these are."""
    parts, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists, total = [NeighbourLists(book) for book in codebooks], np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            vectors = _scaled(batch.column(0), parts, scale)
            for part in range(parts):
                np.add.at(total[part], lists[part].nearest(vectors[:, part])[0], np.pad(vectors[:, part], ((0, 0), (0, 1)), constant_values=1))
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total.ravel()[held])], ["slot", "n"])

    return run


def fit_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> np.ndarray:
    """Codebooks of whole numbers, improved by k-means over all vectors.

    Every round reads all vectors and sends one sum per entry and component to the driver.

    Args:
        vectors: ``vec_id`` and ``embedding``, as for `encode_vectors`.
        parts: equal parts that a vector is cut into; its length must be a multiple.
        entries: entries per codebook, at first the parts of the vectors with the smallest ids. Rows
            that share an id each count. A smaller table gives fewer entries, an empty one none.
        rounds: times that entries move to the mean of their parts, rounded down.
        scale: factor that makes components whole numbers, rounded down.

    Returns:
        An array by part, entry and component.
    """
    vectors = _usable(vectors)
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    length = len(first[0][0])
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    first = [row[0] for row in first if len(row[0]) == length]
    codebooks = np.ascontiguousarray(_scaled(pa.array(first), parts, scale).transpose(1, 0, 2))
    vectors = vectors.where(F.size("embedding") == length).select("embedding")
    for _ in range(rounds):
        sums = np.zeros(codebooks.size + codebooks.shape[0] * codebooks.shape[1], np.int64)
        found = vectors.mapInArrow(_sums(codebooks, scale), "slot long, n long").groupBy("slot").agg(F.sum("n"))
        for slot, n in found.collect():  # at most one row per number of the codebooks
            sums[slot] = n
        sums = sums.reshape(*codebooks.shape[:2], -1)
        count = sums[:, :, -1:]
        codebooks = np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, scale: int = 1024) -> DataFrame:
    """Replace each vector by the numbers of its parts' nearest codebook entries.

    Returns:
        The rows of ``vectors`` without ``embedding``, with ``code`` (an index per part) and ``error``
        (squared distances, summed over parts); columns of these names are replaced. Rows are left out
        if their vector is null, empty, holds a null or a number that is not finite, or differs in
        length from the codebooks' vectors. Repeated rows are coded as often as they occur.
    """
    parts, _, width = codebooks.shape
    others = [c for c in vectors.columns if c not in ("embedding", "code", "error")]
    usable = _usable(vectors).where(F.size("embedding") == parts * width).select(F.struct(*others).alias("row"), "embedding")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = [NeighbourLists(book) for book in codebooks]
        for batch in batches:
            whole = _scaled(batch.column(1), parts, scale)
            found = [lists[part].nearest(whole[:, part]) for part in range(parts)]
            code = np.stack([entry for entry, _ in found], axis=1).astype(np.int32)
            codes = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * parts), pa.array(code.ravel()))
            error = pa.array(sum(distance for _, distance in found))
            yield pa.RecordBatch.from_arrays([batch.column(0), codes, error], ["row", "code", "error"])

    kinds = usable.schema["row"].dataType.simpleString()
    return usable.mapInArrow(run, f"row {kinds}, code array<int>, error long").select("row.*", "code", "error")


def coded_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes of ``embeddings`` with their errors, also summed per label, and the codebooks' digest."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding", "label")
    codebooks = fit_codebooks(vectors)
    coded = store(encode_vectors(vectors, codebooks), "codes")
    # A key that is never null, so that rows without a label are one group.
    label = F.coalesce(F.col("label").cast("string"), F.lit("none")).alias("own")
    sums = coded.groupBy(label).agg(F.sum("error").alias("label_error"))
    digits = F.lower(F.array_join(F.transform("code", lambda i: F.lpad(F.hex(i), 2, "0")), ""))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return (
        coded.withColumn("own", label)
        .join(sums, "own")
        .select("vec_id", digits.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
    )
