"""Importance resampling against plain Python."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Row

from spark_insights.llm.target_resampling import BLOCK, crc32_spans, feature_buckets, resample_towards

LONG = "x" * (BLOCK * BLOCK + 700) + " end"
TEXTS = [None, "", " ", "Exam question: what IS it?", "naïve été-9 A_b", LONG, "word " * 50_000, "same words here", "same words here"]


def test_checksums_of_spans():
    data = np.random.default_rng(3).integers(0, 256, 9000).astype(np.uint8)
    starts = np.array([0, 5, 5, 100, 8, 0, 4000, 8999])
    ends = np.array([1, 69, 70, 5000, 8 + BLOCK * 7, 9000, 4000 + BLOCK, 9000])
    expected = [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)]
    assert crc32_spans(data, starts, ends).tolist() == expected
    assert crc32_spans(data, starts[:0], ends[:0]).tolist() == []


def features(text: str | None, longest: int) -> list[str]:
    lower = "".join(c.lower() if c < "\x80" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def test_features_and_their_buckets():
    bucket, owner, words = feature_buckets(pa.array(TEXTS), 3, 1000)
    for i, text in enumerate(TEXTS):
        assert Counter(bucket[owner == i].tolist()) == Counter(zlib.crc32(f.encode()) % 1000 for f in features(text, 3))
        assert words[i] == len(features(text, 1))


def expected_draw(docs: list[tuple], target: list[str | None], percent: int, longest: int, least: int) -> list[tuple]:
    def counts(texts):
        return Counter(zlib.crc32(f.encode()) % 50 for t in texts for f in features(t, longest))

    corpus, wanted, rows = counts(t for _, t in docs), counts(target), []
    big_s, big_t = corpus.total() + 50, wanted.total() + 50
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * big_s / ((corpus[b] + 1) * big_t))) for b in range(50)]
    for doc, text in docs:
        own = features(text, longest)
        h = int(hashlib.sha256(f"2024:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[zlib.crc32(f.encode()) % 50] for f in own)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc, len(own), weight, score, None, len(features(text, 1)) >= least])
    able = sorted((r for r in rows if r[5]), key=lambda r: (-r[3], -1 if r[0] is None else r[0], r[1]))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = rank
    return Counter(tuple(r[:5]) for r in rows)


def test_draw_equals_plain_python(spark):
    rng = np.random.default_rng(5)
    docs = [(i % 90 if i % 7 else None, " ".join(f"w{x}" for x in rng.integers(0, 99, rng.integers(0, 30)))) for i in range(200)]
    docs += [(500 + i, t) for i, t in enumerate(TEXTS)] + [(7, "w1 w2 w3 w4")] * 40
    target = ["w1 w2 w3", None, "w4 w5 w5 exam"]
    rows = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score long").repartition(5)
    wanted = spark.createDataFrame([Row(text=t) for t in target], "text string")
    for longest in (1, 2):
        drawn = resample_towards(rows, wanted, 35, longest, 50, 3)
        assert Counter(map(tuple, drawn.collect())) == expected_draw(docs, target, 35, longest, 3)
    assert resample_towards(rows.limit(0), wanted.limit(0)).collect() == []
