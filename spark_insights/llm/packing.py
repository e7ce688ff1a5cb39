"""Packing documents into sequences of bounded length, in their order, by dynamic programming."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .word_tokens import CODED_BYTES, word_tokenizer
from .words import blocks

#: What a cut costs besides padding, in tokens: after a sentence of a document, and elsewhere in it.
SENTENCE_CUT, HARD_CUT = 24, 512

#: Tokens planned at once. The last sequence of a plan stays open for the next documents.
PLAN_TOKENS = 1 << 20

_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def cut_points(ends: np.ndarray, sentences: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a sequence may end, with what a cut there costs.

    These are the ends of documents and of sentences. A stretch without any, as long as half
    a sequence or more, also gets regular places, so that no text is too long to pack.
    """
    at = np.unique(np.concatenate([[0], ends, sentences]))
    gaps = [np.arange(at[i], at[i + 1], max(1, length // 64)) for i in np.flatnonzero(np.diff(at) > length // 2)]
    places = np.unique(np.concatenate([at, *gaps])) if gaps else at
    cost = np.where(np.isin(places, at), SENTENCE_CUT, HARD_CUT)
    cost[np.isin(places, ends)] = 0
    return places, cost


def best_cuts(places: np.ndarray, cost: np.ndarray, length: int) -> list[int]:
    """Ends of the sequences that waste least: padding plus the cost of each cut.

    A sequence from place i to place j leaves ``length - (j - i)`` tokens of padding, so the
    best start of every j is the least ``total + i`` over a sliding window, which a queue of
    rising values holds at its head.
    """
    at, cost = places.tolist(), cost.tolist()
    start, queue, values, head = [0] * len(at), [0], [0], 0
    for j in range(1, len(at)):
        here = at[j]
        while at[queue[head]] < here - length:
            head += 1
        start[j] = queue[head]
        value = values[head] + length + cost[j]  # the least total up to here, plus ``here``
        while len(queue) > head and values[-1] >= value:
            queue.pop()
            values.pop()
        queue.append(j)
        values.append(value)
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = start[j]
    return cuts[::-1]


def _pack(path: str, length: int, end_id: int):
    def run(batches):
        coder, number = word_tokenizer(path), TaskContext.get().partitionId() << 32
        # Open documents, and the tokens after the last finished sequence.
        ids, docs, begins, ends, done, size = [], [], [], [], 0, 0

        def plan(last: bool) -> pa.RecordBatch:
            nonlocal ids, docs, begins, ends, done, number
            tokens, begin, end = np.concatenate(ids), np.array(begins), np.array(ends)
            sentences = np.flatnonzero(coder.ends_sentence[tokens]) + 1 + done
            sentences = sentences[~np.isin(sentences + 1, end)]  # only the closing id would follow
            places, cost = cut_points(end - done, sentences - done, length)
            cuts = np.array([0, *best_cuts(places, cost, length)]) + done
            cuts = cuts if last or len(cuts) < 3 else cuts[:-1]
            edges = np.unique(np.concatenate([cuts, end[end < cuts[-1]]]))
            a, n = edges[:-1], np.diff(edges)
            doc, sequence = np.searchsorted(end, a, "right"), np.searchsorted(cuts, a, "right") - 1
            used = tokens[: cuts[-1] - done]
            packed = pa.Array.from_buffers(
                pa.binary(), len(n), [None, pa.py_buffer(((edges - done) * 4).astype(np.int32)), pa.py_buffer(used)]
            )
            out = pa.RecordBatch.from_arrays(
                [pa.array([docs[i] for i in doc], pa.int64()), *map(pa.array, (a - begin[doc], n)), packed]
                + [*map(pa.array, ((end - begin)[doc], number + sequence, a - cuts[sequence]))],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )
            number, done = number + len(cuts) - 1, int(cuts[-1])
            open_docs = int(np.searchsorted(end, done, "right"))
            ids, docs, begins, ends = [tokens[len(used) :]], docs[open_docs:], begins[open_docs:], ends[open_docs:]
            return out

        for batch in batches:
            for at, texts in blocks(batch.column(1), CODED_BYTES):
                names = batch.column(0).slice(at, len(texts)).to_pylist()
                coded, starts = coder.code(texts)
                for doc, a, b in zip(names, starts[:-1], starts[1:]):
                    own = coded[a:b]
                    ids += [own, np.array([end_id], np.uint32)]
                    docs.append(doc)
                    begins.append(size)
                    size += len(own) + 1
                    ends.append(size)
                if size - done >= PLAN_TOKENS:
                    yield plan(False)
        if size > done:
            yield plan(True)

    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack tokenised documents into sequences of at most ``length`` tokens.

    Documents keep the order in which the table delivers them. Each task packs its own part
    as a stream and leaves only the last sequence of that part unfilled; nothing is shuffled.

    Args:
        docs: ``doc_id`` and ``text``; other columns are ignored.
        tokenizer_file: vocabulary whose words end at blanks, at one path on every executor.
        length: most tokens of a sequence.
        end_id: id that closes every document.

    Returns:
        One row per piece of a document: ``doc_id`` (as given, null too), ``start`` in the
        document, ``length``, ``ids`` (32-bit little-endian), ``doc_tokens`` of the whole
        document, ``sequence_id`` and the piece's ``offset`` in that sequence. A null or empty
        text is just ``end_id``. Repeated rows are packed as often as they occur.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(_pack(tokenizer_file, length, end_id), _SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of ``documents`` lies in sequences of 4096 tokens, with a checksum."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
