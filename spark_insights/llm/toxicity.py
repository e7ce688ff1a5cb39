"""Toxicity scores from a small convolutional network, trained in Spark tasks on all labelled texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ..operators.joins import bounded_broadcast
from ..session import materialize
from .words import blocks, hash_words, mix, text_bytes

#: Labelled texts, and their characters, that one task learns from. More are dealt over several tasks.
PART_TEXTS, PART_CHARS = 16_000, 100_000_000

#: Letters that stand for a word's stem. A word is its own embedding plus that of its stem.
STEM = 4

#: Buckets that words and stems are hashed to, numbers per word, filters of each width, and the widths in words.
BUCKETS, DEPTH, FILTERS, WIDTHS = 1 << 20, 12, 16, (1, 2, 3)

#: A bucket has an own embedding if this share of the texts learnt from holds a word of it, and at
#: least so many texts. The others share one, so the network can't learn texts by their rare words.
COMMON_SHARE, COMMON_TEXTS = 0.005, 4

#: Rows of the embedding table for the blank around texts and for all uncommon words.
BLANK, UNCOMMON = 0, 1

EPOCHS, BATCH, RATE, DECAY = 12, 32, 0.04, 0.02

#: Few texts are gone through more often than ``EPOCHS``, until the network has seen so many batches.
LEAST_BATCHES = 600

#: With more batches than this in all ``EPOCHS``, texts are gone through less often, but at least so many times.
ENOUGH_BATCHES, LEAST_EPOCHS = 1700, 3

#: With fewer texts of a class, none are set aside.
FEW = 20

#: The limit of all languages counts as so many toxic texts in the limit of each.
SHARED_TEXTS = 10

#: Standard deviation of untrained embeddings; small, so that only learnt words move a filter.
SPREAD = 0.01

#: Share of the words hidden in each round, so that the network learns all signs, not just one.
HIDDEN = 0.5

#: A score of this or more means toxic, in every language.
TOXIC = 0.7

#: Steps in a raw score of 1. Texts are counted by step to choose the limits.
STEPS = 1000

#: Columns in which tasks return their weights, and the parts of 1 that they count in. Sums of whole
#: numbers don't depend on the order of the tasks.
COLUMNS, UNIT = 16, 2.0**40

#: Frequent short words that tell the languages with own thresholds apart; other texts share one.
LANGUAGE_WORDS = {
    "de": "der die das und ist von mit den dem nicht ein eine zu sich auf",
    "en": "the of and to in is that for it was with on be at by",
    "es": "el los las y en por con una para del al lo su no es",
    "fr": "le les des et est une dans pour que du sur au pas qui ce",
}

_LOWER = np.arange(256)
_LOWER[65:91] += 32
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[[x for x in range(33, 127) if not chr(x).isalnum()]] = 32


class Network(NamedTuple):
    """Weights, and the raw score from which a text of each language counts as toxic."""

    rows: np.ndarray  # (BUCKETS,): the embedding of each bucket's words
    words: np.ndarray  # (embeddings, DEPTH)
    filters: np.ndarray  # (sum of WIDTHS, DEPTH, FILTERS)
    bias: np.ndarray  # (len(WIDTHS) * FILTERS,)
    top: np.ndarray  # (len(WIDTHS) * FILTERS + 1,)
    limits: np.ndarray  # (len(LANGUAGE_WORDS) + 1,)


def _hashed(texts: pa.Array) -> list[np.ndarray]:
    """The buckets of each word and of its stem (two columns) for each text; signs separate words."""
    found = []
    for _, part in blocks(texts, 1 << 20):
        data, offsets = text_bytes(part)
        buffers = [None, pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(_LETTERS[data])]
        words = hash_words(pa.Array.from_buffers(pa.large_string(), len(part), buffers), lower=True)
        stems, sizes = np.ones(len(words.starts), np.uint64), words.ends - words.starts
        for i in range(STEM):
            letter = _LOWER[words.data[np.minimum(words.starts + i, len(words.data) - 1)]]
            stems = stems * np.uint64(256) + np.where(sizes > i, letter, 0).astype(np.uint64)
        both = np.stack([words.hashes, mix(stems)], axis=1) >> np.uint64(64 - (BUCKETS.bit_length() - 1))
        found += np.split(both.astype(np.int32), words.first[1:-1])
    return found


def _joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Several texts in a row, blanks between them, and where each begins."""
    blank = np.full((max(WIDTHS), 2), BLANK, np.int32)
    sizes = np.array([len(x) for x in texts]) + len(blank)
    return np.concatenate([part for x in texts for part in (x, blank)]), np.cumsum(sizes) - sizes


def _responses(net: Network, words: np.ndarray) -> np.ndarray:
    """What each filter answers at each word, before the bias."""
    out, k = np.zeros((len(words), len(WIDTHS) * FILTERS), np.float32), 0
    for i, width in enumerate(WIDTHS):
        for shift in range(width):
            own, answers = out[: len(words) - shift, i * FILTERS : (i + 1) * FILTERS], net.words @ net.filters[k]
            own += answers[words[shift:, 0]]
            own += answers[words[shift:, 1]]
            k += 1
    out[words[:, 0] == BLANK] = 0  # past a text's end a filter must not see the next text
    return out


def _languages(texts: list[np.ndarray]) -> np.ndarray:
    """The language whose frequent words a text holds most of; the last number for none."""
    votes = np.zeros((BUCKETS, len(LANGUAGE_WORDS)), np.int64)
    for i, words in enumerate(LANGUAGE_WORDS.values()):
        votes[np.concatenate(_hashed(pa.array([words])))[:, 0], i] = 1
    counts = np.array([votes[x[:, 0]].sum(axis=0) for x in texts]).reshape(len(texts), -1)
    return np.where(counts.any(axis=1), counts.argmax(axis=1), len(LANGUAGE_WORDS))


def _raw_scores(net: Network, texts: list[np.ndarray]) -> np.ndarray:
    words, starts = _joined([net.rows[x] for x in texts])
    pooled = np.maximum(np.maximum.reduceat(_responses(net, words), starts) + net.bias, 0)
    return (pooled @ net.top[:-1] + net.top[-1]).astype(np.float64)


def _untrained(common: np.ndarray) -> tuple[Network, list[np.ndarray]]:
    """A network with own embeddings for the ``common`` buckets, and the sums of its squared steps."""
    rng, size = np.random.default_rng(3), len(WIDTHS) * FILTERS
    rows = np.full(BUCKETS, UNCOMMON, np.int32)
    rows[common] = np.arange(len(common)) + 2
    net = Network(
        rows,
        rng.normal(0, SPREAD, (len(common) + 2, DEPTH)).astype(np.float32),
        rng.normal(0, 0.3, (sum(WIDTHS), DEPTH, FILTERS)).astype(np.float32),
        np.zeros(size, np.float32),
        np.append(rng.normal(0, 0.3, size), 0).astype(np.float32),
        np.zeros(len(LANGUAGE_WORDS) + 1),
    )
    net.words[BLANK] = 0
    return net, [np.zeros_like(w) for w in net[1:5]]


def _fit(net: Network, slopes: list[np.ndarray], texts: list[np.ndarray], toxic: np.ndarray, epochs: int, seed: list[int]) -> None:
    """Go through the texts ``epochs`` times and change the weights and ``slopes`` in place."""
    rng, weights = np.random.default_rng(seed), net[1:5]
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for some in np.split(order, range(BATCH, len(order), BATCH)):
            words, starts = _joined([net.rows[texts[i]] for i in some])
            words[(rng.random(len(words)) < HIDDEN) & (words[:, 0] != BLANK)] = UNCOMMON
            answers = _responses(net, words)
            ends = np.append(starts[1:], len(words))
            best = np.array([a + answers[a:b].argmax(axis=0) for a, b in zip(starts, ends)])  # text, filter
            pooled = np.maximum(np.take_along_axis(answers, best, axis=0) + net.bias, 0)
            error = 1 / (1 + np.exp(-(pooled @ net.top[:-1] + net.top[-1]))) - toxic[some]
            back = (error[:, None] * net.top[:-1] * (pooled > 0)).astype(np.float32) / len(some)
            steps = [np.zeros_like(net.words), np.zeros_like(net.filters), back.sum(axis=0)]
            steps.append(np.append(error @ pooled, error.sum()).astype(np.float32) / len(some))
            k = 0
            for i, width in enumerate(WIDTHS):
                own = slice(i * FILTERS, (i + 1) * FILTERS)
                for shift in range(width):
                    for seen in np.moveaxis(words[np.minimum(best[:, own] + shift, len(words) - 1)], 2, 0):
                        steps[1][k] += np.einsum("tf,tfd->df", back[:, own], net.words[seen])
                        np.add.at(steps[0], seen, back[:, own, None] * net.filters[k].T)
                    k += 1
            steps[0][BLANK] = 0
            for weight, slope, step in zip(weights, slopes, steps):  # Adagrad: rare words learn as fast as frequent ones
                slope += step**2
                weight -= RATE * (step / (np.sqrt(slope) + 1e-6) + DECAY * weight)


def _undecided() -> Network:
    """A network that gives every text a score of 0.5."""
    size = len(WIDTHS) * FILTERS
    return Network(
        np.full(BUCKETS, UNCOMMON, np.int32),
        np.zeros((2, DEPTH), np.float32),
        np.zeros((sum(WIDTHS), DEPTH, FILTERS), np.float32),
        np.zeros(size, np.float32),
        np.zeros(size + 1, np.float32),
        np.full(len(LANGUAGE_WORDS) + 1, np.log(TOXIC / (1 - TOXIC))),
    )


def _best_limit(steps: np.ndarray, toxic: np.ndarray, n: np.ndarray) -> float:
    """The raw score that splits two classes with the best F1, midway to the next lower one.

    ``n`` texts of class ``toxic`` have a score of ``steps``.
    """
    levels, place = np.unique(-steps, return_inverse=True)
    hits, found = np.cumsum(np.bincount(place, n * toxic)), np.cumsum(np.bincount(place, n))
    at = int(np.argmax(2 * hits / (found + hits[-1])))
    return -float(levels[at] + levels[min(at + 1, len(levels) - 1)]) / 2 / STEPS


def _each_part(run: Callable[[int, Iterable[pa.RecordBatch]], pa.RecordBatch]):
    """A task that calls ``run`` with the number and the rows of the part it holds."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = (batch for batch in batches if batch.num_rows)
        for first in filled:
            yield run(first["part"][0].as_py(), chain([first], filled))

    return task


def _texts(batches: Iterable[pa.RecordBatch], few: bool, aside: bool) -> tuple[list[np.ndarray], np.ndarray]:
    """The texts to learn from, or those set ``aside`` to choose the limits, and which are toxic.

    Only the hashed words of a part are held, never all its texts.
    """
    texts, classes, before = [], [np.zeros(0, np.int32)], np.zeros(2, np.int64)
    for batch in batches:
        toxic = batch["toxic"].to_numpy()
        place = before[toxic] + np.where(toxic == 1, np.cumsum(toxic == 1), np.cumsum(toxic == 0))  # in its class, from 1
        before += np.bincount(toxic, minlength=2)
        own = ((place % 4 == 0) == aside) | few
        texts += _hashed(batch["text"].filter(pa.array(own)))
        classes.append(toxic[own])
    return texts, np.concatenate(classes)


def _common_buckets(rows: DataFrame, few: bool) -> tuple[np.ndarray, int]:
    """The buckets whose words enough texts hold, and the number of texts to learn from."""

    def run(_: int, batches: Iterable[pa.RecordBatch]) -> pa.RecordBatch:
        texts, _ = _texts(batches, few, False)
        held = np.zeros(BUCKETS, np.int64)
        for words in texts:
            held[np.unique(words)] += 1
        seen = np.flatnonzero(held)
        return pa.RecordBatch.from_arrays([pa.array(np.append(seen, -1)), pa.array(np.append(held[seen], len(texts)))], ["bucket", "n"])

    held = materialize(rows.mapInArrow(_each_part(run), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")))
    size = held.where("bucket = -1").first()["n"]
    common = held.where((F.col("bucket") >= 0) & (F.col("n") >= max(COMMON_TEXTS, COMMON_SHARE * size)))
    return np.sort(common.select("bucket").toArrow()["bucket"].to_numpy()), size


def _learn(rows: DataFrame, net: Network, slopes: list[np.ndarray], few: bool, epochs: int, turn: int) -> None:
    """Let every part go on from the same weights, and set them to the mean of what the parts make of them."""
    state = [*net[1:5], *slopes]

    def run(part: int, batches: Iterable[pa.RecordBatch]) -> pa.RecordBatch:
        own = Network(net.rows, *(w.copy() for w in net[1:5]), net.limits)
        steps = [x.copy() for x in slopes]
        _fit(own, steps, *_texts(batches, few, False), epochs, [3, turn, part])
        flat = np.concatenate([*(x.ravel() for x in own[1:5]), *(np.sqrt(x).ravel() for x in steps)]).astype(np.float64)
        flat = np.rint(np.pad(flat, (0, -len(flat) % COLUMNS)) * UNIT).astype(np.int64).reshape(-1, COLUMNS)
        return pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), *map(pa.array, flat.T.copy())], names)

    names = ["at", *(f"w{i}" for i in range(COLUMNS))]
    learnt = rows.mapInArrow(_each_part(run), ", ".join(f"{name} long" for name in names))
    sums = learnt.groupBy("at").agg(F.count("*").alias("parts"), *(F.sum(name).alias(name) for name in names[1:])).toArrow().sort_by("at")
    flat = np.stack([sums[name].to_numpy() for name in names[1:]], axis=1) / sums["parts"].to_numpy()[:, None] / UNIT
    ends = np.cumsum([x.size for x in state])
    for i, (x, mean) in enumerate(zip(state, np.split(flat.ravel(), ends))):
        x[...] = (mean if i < 4 else mean**2).reshape(x.shape)


def _choose_limits(rows: DataFrame, net: Network, few: bool) -> None:
    def run(_: int, batches: Iterable[pa.RecordBatch]) -> pa.RecordBatch:
        texts, toxic = _texts(batches, few, True)
        scores = [_raw_scores(net, texts[i : i + BATCH]) for i in range(0, len(texts), BATCH)]
        steps = np.rint(np.concatenate([np.zeros(0), *scores]) * STEPS).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (_languages(texts), steps, toxic)], ["language", "step", "toxic"])

    scored = rows.mapInArrow(_each_part(run), "language long, step long, toxic long")
    counts = scored.groupBy("language", "step", "toxic").agg(F.count("*").alias("n")).toArrow()
    language, steps, toxic, n = (x.to_numpy() for x in counts.columns)
    common = _best_limit(steps, toxic, n)
    for i in range(len(net.limits)):
        own = language == i
        known = (toxic * n)[own].sum()
        limit = _best_limit(steps[own], toxic[own], n[own]) if known else common
        net.limits[i] = common + (limit - common) * known / (known + SHARED_TEXTS)


def _dealt(texts: DataFrame, parts: int) -> DataFrame:
    """Deal labelled texts over ``parts`` by their ``doc_id``, each part to a task of its own and in a fixed order."""
    at = F.xxhash64("doc_id")
    rows = texts.select("text", "toxic", at.alias("at"), F.pmod(at, F.lit(parts)).cast("int").alias("part"))
    return rows.repartitionById(parts, F.col("part")).sortWithinPartitions("at", "text")


def train(docs: DataFrame, labels: DataFrame) -> Network:
    """Train on all labelled texts; the same tables give the same network.

    Texts are dealt over parts by their ``doc_id``. Each part's task goes through its own texts, and
    the mean of all parts' weights is where the next turn begins (iterative parameter mixing).

    A quarter of each class is set aside to choose the limits. If a class has fewer than ``FEW``
    texts, a quarter would tell too little, and all texts serve for both. A language's limit is
    blended with that of all languages by its number of toxic texts. Without texts of both classes
    there is nothing to tell apart, and every text gets the same score, below ``TOXIC``.

    Args:
        docs: ``doc_id``, ``text``.
        labels: ``doc_id``, ``toxic`` (0 or 1); rows with a null are ignored.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int")).where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = bounded_broadcast(materialize(known))
    docs = docs.select("doc_id", "text").where("text IS NOT NULL")
    lengths = docs.select("doc_id", F.length("text").alias("chars")).join(known, "doc_id")
    sizes = lengths.groupBy("toxic").agg(F.count("*").alias("n"), F.sum("chars").alias("chars")).collect()
    if len(sizes) < 2:
        return _undecided()
    few, n, chars = min(r.n for r in sizes) < FEW, sum(r.n for r in sizes), sum(r.chars for r in sizes)
    parts = 1 + max(n // PART_TEXTS, chars // PART_CHARS)
    rows = materialize(_dealt(docs.join(known, "doc_id"), parts)).select("part", "text", "toxic")
    common, size = _common_buckets(rows, few)
    net, slopes = _untrained(common)
    epochs = max(LEAST_EPOCHS, min(EPOCHS, ENOUGH_BATCHES * BATCH // size), -(-LEAST_BATCHES * BATCH // size))
    for turn, some in enumerate([epochs] if parts == 1 else [1] * epochs):
        _learn(rows, net, slopes, few, some, turn)
    _choose_limits(rows, net, few)
    return net


def toxicity(text: Column, net: Network) -> Column:
    """The score of a text column, 0 to 1; ``TOXIC`` or more means toxic.

    Whole texts are read. Only the text counts: its language is guessed from its own words. A
    null or empty text gets the score of a text in which no filter finds anything.
    """

    def run(column: pa.Array) -> pa.Array:
        scores = [np.zeros(0)]
        for _, part in blocks(column, 1 << 20):
            texts = _hashed(part)
            scores.append(_raw_scores(net, texts) - net.limits[_languages(texts)])
        shifted = np.concatenate(scores) + np.log(TOXIC / (1 - TOXIC))
        return pa.array(1 / (1 + np.exp(-np.clip(shifted, -500, 500))))

    return arrow_udf(run, "double").asNondeterministic()(text)  # so that it runs once, however often it is used


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learnt without the third that is held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    net = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), net).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))
