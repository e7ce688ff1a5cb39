"""Token ids and packing against the tokenizer libraries themselves."""

import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spark_insights.llm import byte_tokens
from spark_insights.llm.packing import best_cuts, cut_points, pack_documents

TEXTS = [None, "", " ", "It's  a\n\ntest 123abc.", "é漢字 🙂!!", "a b\x01c \x01 d", "<|endoftext|> x", "word " * 30_000, "x" * 20_000, " " * 30_000 + "y", "Über ΣΑΣ."]


def _docs(spark):
    return spark.createDataFrame([(i if i else None, t, "z") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")


def test_bytes_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = _docs(spark).select("text", byte_tokens.encode_column(F.col("text"), path).alias("ids"))
    plain = byte_tokens._encodings(path)[0]
    for row in docs.select("*", byte_tokens.decode_column(F.col("ids"), path).alias("data")).collect():
        text = row.text or ""
        assert bytes(row.data).decode() == text
        if len(text) != 30_001:  # so many blanks stop the library
            assert row.ids == plain.encode_ordinary(text)


def test_pieces_hold_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rows = pack_documents(_docs(spark), path, length=64).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r.doc_id == (i or None)), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert {r.doc_tokens for r in own} == {len(ids)}
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 64
    assert pack_documents(_docs(spark).limit(0), path).collect() == []


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(1)
    for _ in range(30):
        ends = np.unique(rng.integers(1, 60, 6))
        places, cost = cut_points(ends, np.unique(rng.integers(1, ends[-1] + 1, 5)), 16)
        best = {0: 0}
        for j, c in zip(places[1:].tolist(), cost[1:].tolist()):
            best[j] = min(best[i] + 16 - (j - i) + c for i in best if j - i <= 16)
        at, spent, price = 0, 0, dict(zip(places.tolist(), cost.tolist()))
        for j in best_cuts(places, cost, 16):
            spent, at = spent + 16 - (j - at) + price[j], j
        assert at == places[-1] and spent == best[at]
