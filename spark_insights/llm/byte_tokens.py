"""Byte-level BPE of whole texts with the tiktoken library, and decoding back to bytes."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: Words with the blank before them, numbers, other signs, and blanks: what is merged separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters encoded in one call. Longer texts are cut where the pattern ends a match anyway.
PART = 1 << 16

#: White space as the split pattern sees it; Python's ``\s`` has four characters more.
_BLANK = "\t-\r \x85\xa0  -     　"

#: A run of blanks this long would exhaust the stack of the pattern's look-ahead.
_LONG_BLANKS = re.compile(f"[{_BLANK}]{{10000,}}")
_SAFE_CUT = re.compile(f"(?<=[^{_BLANK}])(?=[{_BLANK}])")


@lru_cache(maxsize=2)
def _encodings(path: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """The vocabulary with its split pattern, and with one that leaves a text whole."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    name = os.path.basename(path)
    return tuple(
        tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        for pattern in (SPLIT_PATTERN, r"(?s:.+)")
    )


def _parts(text: str) -> Iterator[tuple[str, bool]]:
    """Parts of a text that encode on their own, and whether a part is a single piece.

    A match of the pattern never runs from a non-blank into a blank, so each such place is a
    safe cut. A run of blanks is one piece but for its last character, which goes with what
    follows.
    """
    at = 0
    for run in [*_LONG_BLANKS.finditer(text), None]:
        to = run.start() if run else len(text)
        while to - at > PART and (cut := _SAFE_CUT.search(text, at + PART, to)):
            yield text[at : cut.start()], False
            at = cut.start()
        yield text[at:to], False
        if run:
            at = run.end() - (run.end() < len(text))
            yield text[to:at], True


def encode(text: str, rank_file: str) -> list[int]:
    """Token ids of a text by the ranks in a local file; special tokens have no meaning."""
    split, whole = _encodings(rank_file)
    if len(text) <= PART and not _LONG_BLANKS.search(text):
        return split.encode_ordinary(text)
    return [i for part, single in _parts(text) for i in (whole if single else split).encode_ordinary(part)]


def encode_column(text: Column, rank_file: str) -> Column:
    """The token ids (array of int) of a text column; none for an empty or null text.

    Args:
        rank_file: a tiktoken rank file, at the same path on every executor.
    """

    def run(texts: pa.Array) -> pa.Array:
        coded = [np.array(encode(x.as_py() or "", rank_file), np.int32) for x in texts]  # no Python number outlives its text
        ends = np.cumsum([0, *map(len, coded)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate([*coded, np.zeros(0, np.int32)]))

    return arrow_udf(run, "array<int>").asNondeterministic()(text)  # so that it runs once, however often it is used


def decode_column(ids: Column, rank_file: str) -> Column:
    """The bytes (binary) that token ids stand for; null for a null array.

    They are not made into text, so ids cut from the middle of a character decode too.
    """

    def run(lists: pa.Array) -> pa.Array:
        decode = _encodings(rank_file)[0].decode_bytes
        return pa.array([decode(x.values.to_numpy().tolist()) if x.is_valid else None for x in lists], pa.binary())

    return arrow_udf(run, "binary").asNondeterministic()(ids)


def document_tokens(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Number and digest of each document's tokens, and a digest of what they decode to."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    coded = docs.select("doc_id", encode_column(F.col("text").cast("string"), rank_file).alias("ids"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2(decode_column(F.col("ids"), rank_file), 256).alias("decoded_sha256"),
    )
