"""Drawing the documents that resemble a target text collection, by importance resampling.

Runs of words are hashed into buckets. How much more often a bucket occurs in the target than in
the corpus is its gain, and the gains of a document add up to its weight. Noise on the weights makes
the highest scores a random draw in proportion to them, without replacement.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from .tables import store
from .words import blocks, text_bytes

#: Letters and digits; every byte beyond ASCII counts as a letter.
WORD = np.zeros(256, bool)
WORD[48:58] = WORD[97:123] = WORD[128:] = True

#: A-Z become a-z, other bytes stay.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Bytes of a span that the table of positions covers; longer spans are folded from such blocks.
BLOCK = 64


@lru_cache(maxsize=1)
def _positions() -> np.ndarray:
    """What each byte adds to a checksum by the number of bytes that follow it in its block."""
    table = np.zeros((BLOCK, 256), np.uint32)
    plain = zlib.crc32(bytes(1))
    table[0] = [zlib.crc32(bytes([byte])) ^ plain for byte in range(256)]
    for i in range(1, BLOCK):  # one more byte follows
        table[i] = table[0][table[i - 1] & 255] ^ (table[i - 1] >> 8)
    return table


@lru_cache(maxsize=32)
def _shift(power: int) -> np.ndarray:
    """What each of a checksum's four bytes becomes when ``BLOCK * 2**power`` bytes follow."""
    if not power:
        return _positions()[BLOCK - 1 : BLOCK - 5 : -1]
    half = _shift(power - 1)
    return _moved(half, half)


def _moved(sums: np.ndarray, shift: np.ndarray) -> np.ndarray:
    out = shift[0][sums & 255]
    for i in range(1, 4):
        out = out ^ shift[i][(sums >> np.uint32(8 * i)) & 255]
    return out


@lru_cache(maxsize=1)
def _length_constants() -> np.ndarray:
    return np.array([zlib.crc32(bytes(n)) for n in range(BLOCK * BLOCK)], np.uint32)


def crc32_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 (uint32) of every span ``data[start:end]``; spans may overlap, none may be empty.

    The checksum is linear but for a constant per length: each byte adds a value that depends on the
    byte and its distance from the end only. These values are looked up and joined by exclusive or.
    """
    if not len(starts):
        return np.zeros(0, np.uint32)
    length = ends - starts
    blocks_of = -(-length // BLOCK)
    span = np.repeat(np.arange(len(starts)), blocks_of)
    last = np.cumsum(blocks_of)
    after = last[span] - np.arange(last[-1]) - 1  # full blocks that follow in the span
    block_end = ends[span] - after * BLOCK
    block_start = np.maximum(block_end - BLOCK, starts[span])
    size = block_end - block_start
    first = np.cumsum(size) - size
    at = np.arange(first[-1] + size[-1]) + np.repeat(block_start - first, size)
    behind = np.repeat(block_end - 1, size) - at
    sums = np.bitwise_xor.reduceat(_positions().ravel()[behind * 256 + data[at]], first)
    for power in range(int(after.max()).bit_length()):
        rows = np.flatnonzero(after >> power & 1)
        sums[rows] = _moved(sums[rows], _shift(power))
    sums = np.bitwise_xor.reduceat(sums, last - blocks_of)
    constants = _length_constants()
    short = length < len(constants)
    known = constants[np.where(short, length, 0)]
    for i in np.flatnonzero(~short):
        known[i] = _zeros_checksum(int(length[i]))
    return sums ^ known


def _zeros_checksum(length: int) -> int:
    value = 0
    for at in range(0, length, 1 << 20):
        value = zlib.crc32(bytes(min(1 << 20, length - at)), value)
    return value


def feature_buckets(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of each feature, the text it belongs to, and the number of words of each text.

    Features are all runs of 1 to ``longest`` consecutive words, A-Z lower-cased, joined by a blank.
    """
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    word = np.concatenate([[False], WORD[data], [False]])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True  # a text's end also ends its last word
    begins = np.flatnonzero(word[1:] & (~word[:-1] | edge))
    size = np.flatnonzero(word[:-1] & (~word[1:] | edge)) - begins
    # The words again, with one blank after each.
    ends = np.cumsum(size + 1) - 1
    joined = np.full(len(size) + int(size.sum()), 32, np.uint8)
    letters = np.flatnonzero(word[1:-1])
    joined[np.arange(len(letters)) + np.repeat(np.arange(len(size)), size)] = data[letters]
    text = np.searchsorted(offsets, begins, "right") - 1
    found, owner = [], []
    for n in range(1, longest + 1):
        last = np.arange(n - 1, len(text))
        last = last[text[last] == text[last - n + 1]]
        first = last - n + 1
        found.append(crc32_spans(joined, ends[first] - size[first], ends[last]) % np.uint32(buckets))
        owner.append(text[last])
    return np.concatenate(found), np.concatenate(owner), np.bincount(text, minlength=len(texts))


def _count(longest: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, texts in blocks(batch.column(0)):
                total += np.bincount(feature_buckets(texts, longest, buckets)[0], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    return run


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all ``text`` values fall in each bucket."""
    parts = texts.select(F.col("text").cast("string")).mapInArrow(_count(longest, buckets), "bucket long, n long")
    counts = np.zeros(buckets)
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():  # at most one row per bucket
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's share in the target over that in the corpus, rounded down.

    One more occurrence in each bucket keeps the shares above 0.
    """
    ratio = (target + 1) * (corpus.sum() + len(corpus)) / ((corpus + 1) * (target.sum() + len(target)))
    return np.array([math.floor(1000 * math.log(x)) for x in ratio.tolist()])


def _weigh(gains: np.ndarray, longest: int) -> Callable[[pa.Array], pa.Array]:
    def run(texts: pa.Array) -> pa.Array:
        columns = [[np.zeros(0, np.int64)] for _ in range(3)]
        for _, part in blocks(texts):
            bucket, owner, words = feature_buckets(part, longest, len(gains))
            weight = np.bincount(owner, gains[bucket], minlength=len(part))  # whole numbers, so exact in doubles
            for column, own in zip(columns, (words, np.bincount(owner, minlength=len(part)), weight)):
                column.append(own.astype(np.int64))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in columns], ["n_words", "n_features", "weight"])

    return run


def _noise(seed: int, key: Column) -> Column:
    """1000 times a draw from the Gumbel distribution, rounded down, that depends on the seed and key only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    number = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / 4294967296))).cast("long")


def resample_towards(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest: int = 2,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Draw documents, the likelier the more their words resemble those of a target collection.

    Both collections are counted in full. The corpus is read twice, for counts and for weights; only
    numbers are shuffled. To rank the draw, rows are dealt by ranges of the score.

    Args:
        docs: ``doc_id`` (whole number) and ``text``; other columns are ignored.
        target: texts to resemble, in a column ``text``.
        percent: share of the documents with enough words that is drawn, rounded down.
        longest: most words of a feature.
        buckets: number of buckets; their counts are held by the driver and every task.
        least_words: documents with fewer words are never drawn.

    Returns:
        One row per row of ``docs``: ``doc_id``, ``n_features``, ``weight`` (0 without features),
        ``score`` and ``rank``: 1, 2, 3 ... from the highest score for drawn rows, ties to the smaller
        ``doc_id``, null for all others. A null text has no words. Rows that repeat a ``doc_id`` share
        its noise; those without one share a noise too and come first among ties.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    weigh = arrow_udf(_weigh(gains, longest), "n_words long, n_features long, weight long").asNondeterministic()
    scored = docs.select(F.col("doc_id").cast("long"), weigh(F.col("text").cast("string")).alias("own")).select("doc_id", "own.*")
    scored = scored.withColumn("score", F.col("weight") + _noise(seed, F.col("doc_id")))
    scored = store(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    enough = scored.where(F.col("n_words") >= least_words)
    drawn = percent * enough.count() // 100
    order = [F.desc("score"), F.asc("doc_id"), F.asc("n_features"), F.asc("row")]
    dealt = store(enough.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "ranges")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over one row per partition
    sizes = dealt.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    rank = F.col("before") + F.row_number().over(Window.partitionBy("part").orderBy(*order))
    ranked = dealt.join(sizes, "part").withColumn("rank", rank)
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    short = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(*(columns := ["doc_id", "n_features", "weight", "score", "rank"])).union(short.select(*columns))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of ``documents``, drawn by how much their single words resemble the ``benchmark`` texts."""
    docs, target = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample_towards(docs, target, longest=1)
