"""Removing passages that an earlier document already holds, by a count-min prefilter.

Documents are dealt into chunks and window hashes into blocks, both of bounded size, so that
their number grows with the corpus. Chunks ask the blocks about their windows twice:

1. Each chunk sends its part of the sketch. A block adds the parts up and answers with the
   windows whose estimated count is two or more. The estimate is never too low.
2. Each chunk sends the full hashes of just those windows with the smallest document that
   holds them. The blocks group them exactly and answer with those found earlier elsewhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import Words, blocks, hash_windows, hash_words

#: Bytes of text in a chunk, and of the texts whose windows one block counts.
CHUNK_BYTES = 8 << 20

#: Cells of one row of a block's sketch; a block holds about a third as many windows.
CELLS = 1 << 22

#: Column that names a row's chunk while the rows are dealt out.
CHUNK = "__chunk"

_SKETCH = "chunk long, block long, keys binary, twice binary"
_EXACT = "chunk long, block long, windows binary, check binary, docs binary"
_NOBODY = np.iinfo(np.int64).max


def _windows(texts: pa.Array, docs: np.ndarray, size: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hash and document of every window of several texts."""
    hashes, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for at, part in blocks(texts):
        words = hash_words(part)
        all_windows = hash_windows(words.hashes, size, seed)
        first = np.repeat(np.arange(len(part)), np.diff(words.first))  # text of each word
        inside = first[: len(all_windows)] == first[size - 1 :] if len(all_windows) else np.zeros(0, bool)
        hashes.append(all_windows[inside])
        owners.append(docs[at + first[: len(all_windows)][inside]])
    return np.concatenate(hashes), np.concatenate(owners)


def _numbered(table: pa.Table) -> tuple[pa.Array, np.ndarray, int]:
    """Texts and ids of a chunk's rows with an id, and the chunk's number."""
    chunk = table[CHUNK][0].as_py()
    table = table.filter(pc.is_valid(table["doc_id"]))
    texts = table["text"].cast(pa.large_string()).combine_chunks()
    return texts, table["doc_id"].to_numpy(), chunk


def _cut(values: np.ndarray, bits: int) -> list[tuple[int, int, int]]:
    """Block, begin and end of each run of sorted hashes with the same leading ``bits``."""
    block = (values >> np.uint64(64 - bits)).astype(np.int64)
    edges = np.concatenate([[0], np.flatnonzero(np.diff(block)) + 1, [len(block)]])
    return [(int(block[a]), a, b) for a, b in zip(edges[:-1], edges[1:]) if b > a]


def _keys(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Keep a hash's block and the 32 bits after it: what a chunk sends for the sketch."""
    return hashes & ~np.uint64((1 << (32 - bits)) - 1)


def _table(schema: str, rows: list[tuple]) -> pa.Table:
    kinds = {"long": pa.int64(), "binary": pa.binary()}
    fields = [x.split() for x in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.table({name: pa.array(x, kinds[kind]) for (name, kind), x in zip(fields, columns)})


def _arrays(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x, kind) for x in column.to_pylist()]


def _split(values: np.ndarray, like: list[np.ndarray]) -> list[np.ndarray]:
    return np.split(values, np.cumsum([len(x) for x in like])[:-1])


def _sketch(size: int, bits: int):
    """One chunk's part of the sketch in sparse form: its keys, and which occur twice."""

    def run(table: pa.Table) -> pa.Table:
        texts, docs, chunk = _numbered(table)
        keys, count = np.unique(_keys(_windows(texts, docs, size)[0], bits), return_counts=True)
        short = ((keys << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)
        rows = [(chunk, k, short[a:b].tobytes(), np.packbits(count[a:b] > 1).tobytes()) for k, a, b in _cut(keys, bits)]
        return _table(_SKETCH, rows)

    return run


def _cells(keys: np.ndarray) -> list[np.ndarray]:
    """The cell of each key in the two rows of a sketch."""
    shift = np.uint32(32 - (CELLS.bit_length() - 1))
    return [(keys * np.uint32(0x9E3779B1)) >> shift, ((keys ^ (keys >> np.uint32(15))) * np.uint32(0x85EBCA77)) >> shift]


def _estimate(table: pa.Table) -> pa.Table:
    """Merge one block's sketches and mark each chunk's keys that seem to occur twice or more."""
    keys = _arrays(table["keys"], np.uint32)
    twice = [np.unpackbits(x, count=len(k)) for x, k in zip(_arrays(table["twice"], np.uint8), keys)]
    rows = _cells(np.concatenate(keys))
    counts = [np.bincount(cells, weights=1 + np.concatenate(twice), minlength=CELLS)[cells] for cells in rows]
    again = [np.packbits(x).tobytes() for x in _split(np.minimum(*counts) > 1, keys)]
    return pa.table({"chunk": table["chunk"], "block": table["block"], "again": pa.array(again, pa.binary())})


def _suspects(size: int, bits: int):
    """Full hashes and smallest document of a chunk's windows whose estimate is two or more."""

    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        texts, docs, chunk = _numbered(table)
        hashes, owners = _windows(texts, docs, size)
        keys, place = np.unique(_keys(hashes, bits), return_inverse=True)
        again, said = np.zeros(len(keys), bool), dict(zip(answers["block"].to_pylist(), _arrays(answers["again"], np.uint8)))
        for k, a, b in _cut(keys, bits):
            again[a:b] = np.unpackbits(said[k], count=b - a)
        some = again[place]
        hashes, owners, check = hashes[some], owners[some], _windows(texts, docs, size, seed=1)[0][some]
        order = np.lexsort((owners, hashes))
        order = order[np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0]
        hashes, owners, check = hashes[order], owners[order], check[order]
        cut = _cut(hashes, bits)
        return _table(_EXACT, [(chunk, k, *(x[a:b].tobytes() for x in (hashes, check, owners))) for k, a, b in cut])

    return run


def _earliest(table: pa.Table) -> pa.Table:
    """Group one block's windows exactly; tell each chunk which an earlier document elsewhere holds."""
    windows = _arrays(table["windows"], np.uint64)
    all_windows, check = np.concatenate(windows), np.concatenate(_arrays(table["check"], np.uint64))
    docs = np.concatenate(_arrays(table["docs"], np.int64))
    order = np.lexsort((docs, check, all_windows))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(all_windows[order]) != 0) | (np.diff(check[order]) != 0)
    least = np.empty(len(order), np.int64)
    least[order] = docs[order][new][np.cumsum(new) - 1]
    late = [w[x].tobytes() for w, x in zip(windows, _split(least < docs, windows))]
    return pa.table({"chunk": table["chunk"], "late": pa.array(late, pa.binary())})


def _remove(size: int, names: list[str]):
    """Cut the words of late windows out of a chunk's texts."""

    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        texts = table["text"].cast(pa.large_string()).combine_chunks()
        docs = table["doc_id"].fill_null(_NOBODY).to_numpy()
        elsewhere = np.unique(np.concatenate([*_arrays(answers["late"], np.uint64), np.zeros(0, np.uint64)]))
        hashes, owners = _windows(texts, docs, size)
        order = np.lexsort((owners, hashes))
        new = np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0
        late = np.empty(len(order), bool)  # an earlier document of this chunk holds the window
        late[order] = owners[order] > (owners[order][new][np.cumsum(new) - 1] if len(order) else owners)
        late = (late | np.isin(hashes, elsewhere)) & (owners != _NOBODY)
        left, n_words, n_removed, at = [], [], [], 0
        for _, part in blocks(texts):
            words = hash_words(part)
            for text, a, b in zip(part, words.first[:-1], words.first[1:]):
                own, n = late[at : at + max(0, b - a - size + 1)], b - a
                at += len(own)
                gone = np.zeros(n + 1, np.int64)
                starts = np.flatnonzero(own)
                np.add.at(gone, starts, 1)
                np.add.at(gone, starts + size, -1)
                gone = np.cumsum(gone)[:n] > 0
                n_words.append(n)
                n_removed.append(int(gone.sum()))
                left.append(_kept_text(words, a, b, gone) if len(starts) else text.as_py())
        out = {"text": pa.array(left, pa.string()), "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())}
        return pa.table({name: out.get(name, table[name] if name in table.column_names else None) for name in names})

    return run


def _kept_text(words: Words, a: int, b: int, gone: np.ndarray) -> str:
    """The words that are not gone, each run of them with the blanks between its words."""
    edges = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]])))
    runs = zip(edges[::2], edges[1::2])
    return " ".join(words.data[words.starts[a + i] : words.ends[a + j - 1]].tobytes().decode() for i, j in runs)


def remove_repeated_passages(docs: DataFrame, window_words: int = 13) -> DataFrame:
    """Remove each word of a window that also starts in a document with a smaller ``doc_id``.

    A window is ``window_words`` consecutive words of one document. Windows are judged on the
    texts as they come in, so the first document keeps every passage whole.

    Args:
        docs: ``doc_id`` (whole number) and ``text``, with any other columns.

    Returns:
        All rows and columns of ``docs``, with the words gone from ``text``, and ``n_words``
        (before) and ``n_removed``; these two replace columns of their names. Texts that lose
        nothing stay as they are, null ones too. Rows without ``doc_id`` neither lose words nor
        take them from others; rows that repeat a ``doc_id`` do not take words from each other.
    """
    docs = docs.drop("n_words", "n_removed").withColumns(
        {"doc_id": F.col("doc_id").cast("long"), "text": F.col("text").cast("string")}
    )
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = total // CHUNK_BYTES + 1
    bits = int(min(31, max(1, chunks.bit_length())))
    number = F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))), F.lit(chunks))
    # All three passes read these rows: the plan deals them out once and reuses the exchange.
    dealt = docs.withColumn(CHUNK, number).groupBy(CHUNK)
    sketches = dealt.applyInArrow(_sketch(window_words, bits), _SKETCH)
    again = sketches.groupBy("block").applyInArrow(_estimate, "chunk long, block long, again binary")
    exact = dealt.cogroup(again.groupBy("chunk")).applyInArrow(_suspects(window_words, bits), _EXACT)
    late = exact.groupBy("block").applyInArrow(_earliest, "chunk long, late binary")
    schema = docs.schema.add("n_words", "long").add("n_removed", "long")
    return dealt.cogroup(late.groupBy("chunk")).applyInArrow(_remove(window_words, schema.names), schema)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and a digest of what each row of ``documents`` keeps."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    out = remove_repeated_passages(docs)
    return out.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
