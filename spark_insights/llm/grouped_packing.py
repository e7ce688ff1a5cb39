"""Packing documents into as few sequences as possible, by linear grouping and best fit.

Lengths are whole numbers up to that of a sequence, so the numbers of pieces per length describe
the whole problem. They fit on the driver however large the corpus is. The plan made from them
says in which sequences the pieces of each length go; Spark numbers the pieces and looks them up.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from .tables import store
from .word_tokens import CODED_BYTES, word_tokenizer
from .words import blocks

#: Large pieces are longer than this part of a sequence, so a sequence holds at most three of them.
LARGE = 1 / 4

#: Groups of equally many large pieces, each rounded up to its longest one.
GROUPS = 100


class Run(NamedTuple):
    """Pieces ``first``, ``first + 1`` ... of one length, in consecutive sequences from ``sequence`` on."""

    length: int
    first: int
    count: int
    sequence: int
    each: int  # pieces in a sequence, one after another
    offset: int  # where the first of them lies


def group_lengths(counts: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Deal pieces, longest first, into groups of equal numbers.

    Returns the longest length of each group and its number of pieces. Groups with the same longest
    length are one.
    """
    ends = np.cumsum(counts[::-1])  # pieces of each length or longer, longest first
    bounds = np.unique(ends[-1] * np.arange(groups + 1) // groups)
    longest = len(counts) - 1 - np.searchsorted(ends, bounds[:-1], "right")
    sizes, first = np.unique(-longest, return_index=True)
    return -sizes, np.diff(np.append(bounds[first], bounds[-1]))


def _best_pattern(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable set of pieces that fits one sequence (a knapsack problem), as a count per group."""
    value, chosen = np.zeros(capacity + 1), []
    without = np.arange(capacity + 1) - sizes[:, None]  # room before a piece of each group came
    price = np.where(without >= 0, worth[:, None], -np.inf)
    for _ in range(capacity // int(sizes.min())):
        options = value[without] + price
        pick = options.argmax(axis=0)
        best = options[pick, np.arange(capacity + 1)]
        chosen.append(np.where(best > value + 1e-12, pick, len(sizes)))
        value = np.maximum(best, value)
    pattern, room = np.zeros(len(sizes), np.int64), capacity
    for pick in reversed(chosen):
        if pick[room] < len(sizes):
            pattern[pick[room]] += 1
            room -= sizes[pick[room]]
    return float(value[capacity]), pattern


def best_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns of few sizes, with how often to use each, that hold the demand in the fewest sequences.

    Solves the linear relaxation by column generation: prices of the sizes come from the patterns in
    use, and the pattern worth most at these prices enters until none is worth more than a
    sequence. The numbers are rounded down, so a few pieces per size may be left.
    """
    if not len(sizes):
        return []
    use = np.diag(capacity // sizes).astype(float)  # one column per pattern
    often = demand / np.diag(use)
    for _ in range(100 * len(sizes)):
        price = np.linalg.solve(use.T, np.ones(len(sizes)))
        worth, pattern = _best_pattern(sizes, price, capacity)
        if worth <= 1 + 1e-9:
            break
        change = np.linalg.solve(use, pattern.astype(float))
        ratio = np.where(change > 1e-9, often / np.where(change > 1e-9, change, 1), np.inf)
        leaves = int(ratio.argmin())
        often = often - ratio[leaves] * change
        often[leaves] = ratio[leaves]
        use[:, leaves] = pattern
    return [(use[:, i].astype(np.int64), int(often[i] + 1e-6)) for i in range(len(sizes)) if often[i] >= 1 - 1e-6]


def plan_sequences(counts: np.ndarray, groups: int = GROUPS) -> list[Run]:
    """Place ``counts[n]`` pieces of each length n into sequences of ``len(counts) - 1`` tokens.

    Large pieces are rounded up to the longest of their group, and patterns of the few rounded
    lengths are chosen. Then pieces take the places: each time the longest one left that fits beside
    the rounded lengths of the places still open, so that hardly any of the rounding is wasted. What
    is left and the small pieces follow by best fit, longest first: each goes where the least room
    remains.
    """
    capacity, runs, sequence = len(counts) - 1, [], 0
    left, taken = counts.copy(), np.zeros_like(counts)
    # Room left -> stretches of sequences (first, count) with just that room.
    room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def use(length: int, count: int, first: int, each: int, offset: int) -> None:
        runs.append(Run(length, int(taken[length]), count, first, each, offset))
        taken[length] += count
        left[length] -= count

    if left[capacity]:
        sequence = int(left[capacity])
        use(capacity, sequence, 0, 1, 0)
    least = int(capacity * LARGE) + 1
    large = np.where(np.arange(capacity + 1) < least, 0, left)
    sizes, demand = group_lengths(large, groups) if large.any() else (np.zeros(0, np.int64),) * 2
    for pattern, often in best_patterns(sizes, demand, capacity):
        places = np.repeat(sizes, pattern)
        while often:
            chosen, space = [], capacity - int(places.sum())
            for size in places.tolist():
                space += size
                fits = np.flatnonzero(left[least : space + 1])
                while len(fits) and chosen.count(least + fits[-1]) >= left[least + fits[-1]]:
                    fits = fits[:-1]
                if len(fits):
                    chosen.append(int(least + fits[-1]))
                    space -= chosen[-1]
            if not chosen:
                break
            n = min([often, *(int(left[length]) // chosen.count(length) for length in chosen)])
            offset = 0
            for length in chosen:
                use(length, n, sequence, 1, offset)
                offset += length
            room[capacity - offset].append((sequence, n))
            sequence, often = sequence + n, often - n
    for length in np.flatnonzero(left)[::-1].tolist():
        space = length
        while left[length]:
            while space < capacity and not room[space]:
                space += 1
            if not room[space]:  # no open sequence has room
                new = -(-int(left[length]) // (capacity // length))
                room[capacity].append((sequence, new))
                sequence += new
            begin, n = room[space].pop()
            each = min(space // length, int(left[length]))
            full = min(n, int(left[length]) // each)
            use(length, full * each, begin, each, capacity - space)
            room[space - each * length].append((begin, full))
            if full < n:
                room[space].append((begin + full, n - full))
    return runs


def _place(runs: list[Run]):
    """Looks up where the pieces with a length and a number among those of this length go."""
    table = np.array(sorted(runs), np.int64).reshape(-1, len(Run._fields)).T
    length, first, _, sequence, each, offset = table
    starts = np.searchsorted(length, np.arange(length.max(initial=0) + 2))

    def run(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        own, number = lengths.to_numpy(), numbers.to_numpy()
        row, order = np.empty(len(own), np.int64), np.argsort(own, kind="stable")
        edges = np.flatnonzero(np.diff(own[order], prepend=-1, append=-1)) if len(own) else []
        for a, b in zip(edges[:-1], edges[1:]):
            some = order[a:b]
            low, high = starts[own[some[0]]], starts[own[some[0]] + 1]
            row[some] = low + np.searchsorted(first[low:high], number[some], "right") - 1
        nth = number - first[row]
        places = [sequence[row] + nth // each[row], offset[row] + nth % each[row] * own]
        return pa.StructArray.from_arrays([pa.array(x) for x in places], ["sequence_id", "offset"])

    return run


def pack_pieces(pieces: DataFrame, length: Column | str = "length", capacity: int = 2048) -> DataFrame:
    """Give each piece a place in one of few sequences of at most ``capacity`` tokens.

    The pieces' lengths are counted first, then their rows are numbered within each length. A
    length that very many pieces share is numbered in parts, one per partition of the stored
    table, so that it is never gathered in one task.

    Args:
        pieces: any rows; they are stored, so leave out columns that are not needed.
        length: tokens of a piece, from 1 to ``capacity``.

    Returns:
        The rows with ``sequence_id`` and ``offset`` (place of the first token), both long. A
        sequence has no gap. Columns of these names in ``pieces`` are replaced. The number of
        sequences does not depend on how the rows are partitioned.
    """
    length = F.col(length) if isinstance(length, str) else length
    named = pieces.select(F.struct(*[c for c in pieces.columns if c not in ("sequence_id", "offset")]).alias("piece"), length.cast("long").alias("n"))
    stored = store(named.withColumn("part", F.spark_partition_id()), "pieces")
    sizes = store(stored.groupBy("n", "part").agg(F.count("*").alias("count")), "piece-counts")
    counts = np.zeros(capacity + 1, np.int64)
    for n, count in sizes.groupBy("n").agg(F.sum("count")).collect():  # a row per length
        if n is None or not 1 <= n <= capacity:
            raise ValueError(f"a piece of {n} tokens does not fit a sequence of {capacity}")
        counts[n] = count
    earlier = Window.partitionBy("n").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("n", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("n", "part").orderBy(F.lit(0))) - 1
    numbered = stored.withColumn("within", within).join(sizes, ["n", "part"])
    place = arrow_udf(_place(plan_sequences(counts)), "sequence_id long, offset long")
    return numbered.select("piece", place("n", F.col("before") + F.col("within")).alias("place")).select("piece.*", "place.*")


def _cut(path: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = word_tokenizer(path)
        for batch in batches:
            for at, texts in blocks(batch.column(1), CODED_BYTES):
                ids, starts = coder.code(texts)
                ids = np.insert(ids, starts[1:], end_id)
                starts += np.arange(len(starts))
                pieces = -(-np.diff(starts) // capacity)
                doc = np.repeat(np.arange(len(texts)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                edges = np.append(starts[doc] + piece * capacity, starts[-1])
                own = pa.Array.from_buffers(
                    pa.binary(), len(doc), [None, pa.py_buffer((edges * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]
                )
                columns = [batch.column(0).slice(at, len(texts)).take(pa.array(doc)), piece, piece * capacity, np.diff(edges), own]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["doc_id", "piece", "start", "length", "ids"])

    return run


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenise documents and cut those longer than a sequence.

    Args:
        docs: ``doc_id`` and ``text``; other columns are ignored.
        tokenizer_file: vocabulary whose words end at blanks, at one path on every executor.
        capacity: tokens of each piece but a document's last one.
        end_id: id that closes every document.

    Returns:
        One row per piece: ``doc_id`` (as given, null too), ``piece`` (from 0), ``start`` in the
        document, ``length`` and ``ids`` (32-bit little-endian). A null or empty text is just
        ``end_id``. Repeated rows are coded as often as they occur.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(
        _cut(tokenizer_file, capacity, end_id), "doc_id long, piece long, start long, length long, ids binary"
    )


def packed_pieces(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of ``documents`` lies in sequences of 2048 tokens, with a checksum."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    pieces = pieces.select("doc_id", F.col("piece").cast("int"), "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(pieces)
