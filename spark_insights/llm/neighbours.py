"""Approximate nearest neighbours with a forest of sorted hash strings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Sorted arrays per block, and bits of each hash string (at most 62).
TREES, BITS = 128, 32

#: Rows that a query compares itself with in each block: this share of the block, and so many for
#: each neighbour wanted. Vectors whose neighbours stand out need far less; this keeps recall above
#: 0.9 where the nearest have a cosine of just 0.4.
LOOK, LOOK_PER_NEIGHBOUR = 0.35, 10

#: Vectors of a block, and queries that visit a block together.
BLOCK_ROWS, QUERY_ROWS = 8192, 4096


class Forest:
    """Hash strings of one block of vectors, sorted once per tree."""

    def __init__(self, vectors: np.ndarray, seed: int = 7):
        self.centre = vectors.mean(axis=0)
        self.planes = np.random.default_rng(seed).normal(size=(TREES, vectors.shape[1], BITS)).astype(np.float32)
        hashes = self.hash(vectors)
        self.order = np.argsort(hashes, axis=1, kind="stable").astype(np.int32)
        self.sorted = np.take_along_axis(hashes, self.order, axis=1)

    def hash(self, vectors: np.ndarray) -> np.ndarray:
        """A string of bits per tree (rows) and vector: on which side of random planes it lies."""
        off, places = (vectors - self.centre).astype(np.float32), 1 << np.arange(BITS, dtype=np.int64)[::-1]
        return np.array([(off @ planes > 0) @ places for planes in self.planes])

    def candidates(self, queries: np.ndarray, least: int) -> list[np.ndarray]:
        """Rows that share a long prefix with each query.

        Vectors with a common prefix are neighbours in a sorted array. All trees ascend from the
        longest prefixes together, one bit at a time, until they hold ``least`` rows of the block.
        """
        hashes = self.hash(queries)
        found: list[np.ndarray] = [np.zeros(0, np.int64)] * len(queries)
        open_queries = np.arange(len(queries))
        for free in range(BITS + 1):
            low = (hashes[:, open_queries] >> free) << free
            ranges = [(np.searchsorted(s, a), np.searchsorted(s, a + (1 << free))) for s, a in zip(self.sorted, low)]
            total = sum(b - a for a, b in ranges)
            for i in np.flatnonzero(total >= least):
                seen = np.zeros(self.order.shape[1], bool)
                for order, (a, b) in zip(self.order, ranges):
                    seen[order[a[i] : b[i]]] = True
                if seen.sum() >= least or free == BITS:
                    found[open_queries[i]] = np.flatnonzero(seen)
            open_queries = np.array([q for q in open_queries if not len(found[q])], np.int64)
            if not len(open_queries):
                break
        return found


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector of finite numbers that are not all zero, as doubles."""
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.size("embedding").alias("length"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where("vec_id IS NOT NULL").where(finite & F.exists("embedding", lambda x: x != 0))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table["embedding"].combine_chunks()
    vectors = vectors if isinstance(vectors, pa.Array) else pa.concat_arrays(vectors.chunks)
    return table["vec_id"].to_numpy(), vectors.flatten().to_numpy().reshape(len(table), -1)


def _search(k: int):
    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(rows) and len(queries):
            # Blocks are put in order, so that a repeated task finds the same neighbours.
            (ids, vectors), (names, asked) = _matrix(rows.sort_by("vec_id")), _matrix(queries)
            least = min(len(ids), int(LOOK * len(ids)) + LOOK_PER_NEIGHBOUR * k + 1)
            for name, query, seen in zip(names, asked, Forest(vectors).candidates(asked, least)):
                seen = seen[ids[seen] != name]
                score = np.einsum("ij,j->i", vectors[seen], query)  # equal vectors get equal scores
                if len(seen) > k:
                    near = score >= np.partition(score, -k)[-k]
                    seen, score = seen[near], score[near]
                best = np.lexsort((ids[seen], -score))[:k]
                out["query_id"].append(np.full(len(best), name))
                out["vec_id"].append(ids[seen][best])
                out["score"].append(score[best])
        kinds = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
        return pa.table({name: np.concatenate([*x, np.zeros(0, kinds[name])]) for name, x in out.items()})

    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query.

    Vectors are dealt into blocks of bounded size, each with a forest of its own, and every
    query visits every block, so recall does not fall as the table grows. In a block it is compared
    only with the rows that the forest proposes, and the best ``k`` are returned. Scores are exact,
    in double precision.

    Args:
        vectors: ``vec_id`` (whole number), ``embedding`` (array of numbers). Vectors of different lengths
            are never neighbours.
        queries: the same columns; a query never finds rows with its own ``vec_id``. Of repeated
            queries one is answered.

    Returns:
        ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``, ties to the smaller ``vec_id``;
        fewer than ``k`` rows if the table has fewer. Vectors that are null, zero, or hold a null
        or a number that is not finite take no part.
    """
    vectors, queries = _usable(vectors), _usable(queries).dropDuplicates(["vec_id"])
    blocks, visits = vectors.count() // BLOCK_ROWS + 1, queries.count() // QUERY_ROWS + 1

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    rows = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("visit", every(visits))
    asked = queries.withColumn("visit", F.pmod(F.xxhash64("vec_id"), F.lit(visits)).cast("int")).withColumn("block", every(blocks))
    pairs = rows.groupBy("length", "block", "visit").cogroup(asked.groupBy("length", "block", "visit"))
    found = pairs.applyInArrow(_search(k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth row of ``embeddings``."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
