"""Plans of few sequences, and the pieces placed by them."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spark_insights.llm.grouped_packing import best_patterns, group_lengths, pack_pieces, plan_sequences, token_pieces

from .test_tokens import TEXTS, _docs


def sequences(counts: np.ndarray) -> int:
    """Check that a plan places every piece once and without gaps; the number of its sequences."""
    held, placed = {}, set()
    for run in plan_sequences(counts):
        for i in range(run.count):
            placed.add((run.length, run.first + i))
            held.setdefault(run.sequence + i // run.each, []).append((run.offset + i % run.each * run.length, run.length))
    assert placed == {(n, i) for n, count in enumerate(counts.tolist()) for i in range(count)}
    for pieces in held.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at < len(counts)
    return len(held)


def test_plans_need_few_sequences():
    rng = np.random.default_rng(4)
    for capacity, lengths in (
        (1, np.ones(5, int)),
        (64, rng.integers(1, 65, 400)),
        (2048, np.clip(rng.lognormal(6, 1, 20_000), 1, 2048).astype(int)),
        (2048, rng.integers(700, 1300, 5_000)),
        (2048, np.repeat([1025, 1023, 683, 682, 341, 1], 3000)),
    ):
        counts = np.bincount(lengths, minlength=capacity + 1)
        least = max(-(-lengths.sum() // capacity), (lengths * 2 > capacity).sum())
        assert least <= sequences(counts) <= 1.03 * least + 2
    assert plan_sequences(np.zeros(9, int)) == []


def test_groups_are_equal_and_patterns_fit():
    counts = np.bincount(np.random.default_rng(1).integers(20, 61, 1000), minlength=65)
    sizes, numbers = group_lengths(counts, 8)
    assert numbers.sum() == 1000 and sizes[0] == 60 and (np.abs(numbers - 125) <= counts.max()).all()
    patterns = best_patterns(sizes, numbers, 64)
    assert all(pattern @ sizes <= 64 for pattern, _ in patterns)
    assert (sum(pattern * often for pattern, often in patterns) <= numbers).all()
    assert best_patterns(np.array([6, 4]), np.array([10, 10]), 10)[0][0].tolist() == [1, 1]


def test_every_token_has_one_place(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    pieces = token_pieces(_docs(spark).withColumn("length", F.lit("x")), path, capacity=64)
    rows = pack_pieces(pieces.withColumn("offset", F.lit(-1)), capacity=64).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r.doc_id == (i or None)), key=lambda r: r.piece)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [r.start for r in own] == [64 * j for j in range(len(own))] and {r.length for r in own[:-1]} <= {64}
    held = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == held.get(r.sequence_id, 0)
        held[r.sequence_id] = r.offset + r.length
    assert len(held) <= -(-sum(held.values()) // 64) + 2 and max(held.values()) <= 64
    assert pack_pieces(pieces.limit(0)).collect() == []


def test_many_pieces_of_one_length(spark):
    pieces = spark.range(3000, numPartitions=7).select("id", F.when(F.col("id") % 3 > 0, 5).otherwise(F.col("id") % 11 + 1).alias("length"))
    rows = pack_pieces(pieces, capacity=12).collect()
    assert sorted(r.id for r in rows) == list(range(3000))
    taken = {(r.sequence_id, r.offset + i) for r in rows for i in range(r.length)}
    assert len(taken) == sum(r.length for r in rows)
    with pytest.raises(ValueError, match="does not fit"):
        pack_pieces(pieces, capacity=4)
