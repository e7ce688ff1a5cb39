"""Rejecting texts whose statistics are far from their language and source, robustly estimated."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from .tables import store
from .words import BLANK, Words, blocks, hash_windows, hash_words, mix

#: Counts made of each text.
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks"]

#: The vector that is judged, free of the text's length, and the least standard deviation of
#: each entry. Most clean texts agree exactly in some entries, and one sign is no outlier.
VECTOR = {
    "word_length": ("word_chars / n_words", 0.3),
    "symbols": ("sqrt(n_symbols / n_words)", 0.1),
    "repeated_lines": ("10 * n_dup_lines / n_words", 0.15),
    "repeated_words": ("n_repeat_words / n_words", 0.1),
    "capitals": ("n_capitals / word_chars", 0.04),
    "marks": ("n_marks / n_words", 0.1),
}

#: Share of the rows that a fit rests on, and how much wider the whole of a normal cloud in six
#: dimensions is than this central share of it (ratio of variances).
CORE, WIDER = 0.5, 1.79

#: Small random sets of rows that the search for the central rows starts from.
STARTS = 50

#: Rows of one robust fit. Larger groups are fitted in parts of this size, then merged.
PART_ROWS = 4096

#: The language counts as so many rows in the norm of each of its sources, and the whole table in
#: that of each language. So a small source is judged mostly by its language, a large one by itself.
SHARED_ROWS = 100

_BYTES = np.arange(256)
_SIGNS = {"n_symbols": b"#*$%&|<>", "n_capitals": bytes(range(65, 91)), "n_marks": b"!?.,;:-_()[]{}\"'/+=@~^"}


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts of whole texts; all are zero for a null or blank text.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, signs of markup and
    tables; ``n_dup_lines``, lines with a word that equal an earlier line; ``n_repeat_words``,
    words in 8-word windows that the text holds at least twice, the first time included.
    """
    found: dict[str, list[np.ndarray]] = {name: [np.zeros(0, np.int64)] for name in STATISTICS}
    for _, part in blocks(texts):
        words = hash_words(part)
        offsets = np.concatenate([[0], np.cumsum(pc.fill_null(pc.binary_length(part), 0).to_numpy(zero_copy_only=False))])

        def within(mask: np.ndarray) -> np.ndarray:
            return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

        found["n_words"].append(np.diff(words.first))
        found["word_chars"].append(np.diff(offsets) - within(BLANK[words.data] | (words.data & 0xC0 == 0x80)))
        for name, signs in _SIGNS.items():
            found[name].append(within(np.isin(_BYTES, list(signs))[words.data]))
        found["n_dup_lines"].append(np.array([_repeated_lines(x) if x else 0 for x in part.to_pylist()]))
        repeated = np.concatenate([[0], np.cumsum(_in_repeats(words, 8))])[words.first]
        found["n_repeat_words"].append(np.diff(repeated))
    return {name: np.concatenate(x).astype(np.int64) for name, x in found.items()}


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    return len(lines) - len(set(lines))


def _in_repeats(words: Words, size: int) -> np.ndarray:
    """Whether each word lies in a window that its own text holds more than once."""
    owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    windows = hash_windows(words.hashes, size) + mix(owner[: max(0, len(owner) - size + 1)])
    starts = np.flatnonzero(owner[: len(windows)] == owner[len(owner) - len(windows) :])
    if not len(starts):
        return np.zeros(len(owner), bool)
    order = starts[np.argsort(windows[starts])]
    same = np.concatenate([[False], np.diff(windows[order]) == 0, [False]])
    starts = order[same[1:] | same[:-1]]
    change = np.zeros(len(owner) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + size, -1)
    return np.cumsum(change)[:-1] > 0


def central_rows(x: np.ndarray, floor: np.ndarray) -> np.ndarray:
    """The rows of the covariance matrix of least determinant among ``CORE`` of all rows.

    Starts from the rows nearest the medians and from small random sets. Each step takes the
    rows nearest to the last estimate, which can only lower the determinant.
    """
    size, rng = max(1, int(np.ceil(CORE * len(x)))), np.random.default_rng(len(x))
    middle = np.median(x, axis=0)
    scale = np.maximum(1.4826 * np.median(np.abs(x - middle), axis=0), floor)
    starts = [np.argsort((((x - middle) / scale) ** 2).sum(axis=1), kind="stable")[:size]]
    starts += [rng.choice(len(x), min(len(x), 3), replace=False) for _ in range(STARTS)]

    def step(rows: np.ndarray) -> tuple[float, np.ndarray]:
        cov = np.cov(x[rows], rowvar=False, bias=True) + np.diag(floor**2)
        off = x - x[rows].mean(axis=0)
        near = np.argsort((off @ np.linalg.inv(cov) * off).sum(axis=1), kind="stable")[:size]
        return np.linalg.slogdet(np.cov(x[near], rowvar=False, bias=True) + np.diag(floor**2))[1], np.sort(near)

    value, rows = min((step(step(s)[1]) for s in starts), key=lambda found: found[0])
    while (new := step(rows))[0] < value - 1e-9:
        value, rows = new
    return rows


_PAIRS = [(i, j) for i in range(len(VECTOR)) for j in range(i, len(VECTOR))]


def _fit_part(table: pa.Table) -> pa.Table:
    """Number, sums and products of the central rows of one part, which add up over parts."""
    x, floor = np.array([table[name].to_numpy() for name in VECTOR]).T, np.array([v[1] for v in VECTOR.values()])
    x = x[np.lexsort(x.T)]  # in any order of arrival, the same rows are found
    core = x[central_rows(x, floor)]
    sums = [len(core), *core.sum(axis=0), *((core[:, i] * core[:, j]).sum() for i, j in _PAIRS)]
    return pa.table({"group": table["group"][:1], **{f"m{i}": pa.array([float(v)]) for i, v in enumerate(sums)}})


def _solve(own: pa.Array, language: pa.Array, table: pa.Array) -> pa.Array:
    """Centre and inverse covariance of each source, blended with its language's and the table's."""
    n, floor, out = len(VECTOR), np.array([v[1] for v in VECTOR.values()]), []
    for levels in zip(table.to_pylist(), language.to_pylist(), own.to_pylist()):
        centre, cov = np.zeros(n), np.zeros((n, n))
        for depth, (count, *rest) in enumerate(levels):
            mean, spread = np.array(rest[:n]) / count, np.zeros((n, n))
            for (i, j), total in zip(_PAIRS, rest[n:]):
                spread[i, j] = spread[j, i] = total / count - mean[i] * mean[j]
            share = count / (count + SHARED_ROWS) if depth else 1
            centre, cov = centre + share * (mean - centre), cov + share * (spread - cov)
        unsure = 1 + 4 * n / levels[0][0]  # a small table tells little about the next text
        inverse = np.linalg.inv((cov * WIDER + np.diag(floor**2)) * unsure)
        out.append([*centre.tolist(), *inverse.ravel().tolist()])
    return pa.array(out, pa.list_(pa.float64()))


def judge_texts(docs: DataFrame, limit: float = 5.0) -> DataFrame:
    """Keep texts that pass two simple rules and resemble the bulk of their language and source.

    A text fails the simple rules with fewer than 20 words or with more than 30 % of its words
    in repeated 8-word windows. The others are measured by ``VECTOR``. Its centre and covariance
    rest on the central half of the rows (minimum covariance determinant), so bad texts do not
    widen the norm they are held against, even if a source has many. Each source's estimate is
    blended with its language's, and that with the whole table's, by their numbers of rows.

    Args:
        docs: ``doc_id``, ``text``, ``lang`` and ``source``; other columns are ignored.
        limit: greatest Mahalanobis distance of a kept text.

    Returns:
        One row per row of ``docs``: ``doc_id``, the counts of ``STATISTICS``, ``base_failed``,
        ``distance`` (null where the simple rules failed) and ``kept``. A null text counts as empty and is
        rejected; a null language or source is a value of its own.
    """
    counts = arrow_udf(
        lambda texts: pa.StructArray.from_arrays([pa.array(x) for x in text_statistics(texts).values()], STATISTICS),
        ", ".join(f"{name} long" for name in STATISTICS),
    ).asNondeterministic()
    rows = docs.select("doc_id", "lang", "source", counts(F.col("text").cast("string")).alias("s"))
    failed = F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words").alias("base_failed")
    levels = [F.to_json(F.struct(*names), {"ignoreNullFields": "false"}) for names in (["lang", "source"], ["lang"])]
    names = [f"group{i}" for i in range(3)]
    rows = store(
        rows.select("doc_id", *(x.alias(name) for x, name in zip([*levels, F.lit("all")], names)), "s.*")
        .select("*", failed, F.xxhash64("doc_id", *STATISTICS).alias("deal")),
        "text-statistics",
    )
    vector = {name: F.expr(rule) for name, (rule, _) in VECTOR.items()}
    members = rows.where("NOT base_failed").select("deal", F.explode(F.array(*names)).alias("group"), *(v.alias(k) for k, v in vector.items()))
    sizes = members.groupBy("group").agg(F.count("*").alias("n"))
    # One key for group and part: with two, the join's exchange would keep a whole group in a task.
    part = F.concat_ws(" ", F.pmod("deal", F.ceil(F.col("n") / PART_ROWS)).cast("string"), "group")
    parts = members.join(sizes, "group").withColumn("part", part).drop("deal", "n")
    moments = [f"m{i}" for i in range(1 + len(VECTOR) + len(_PAIRS))]
    sums = parts.groupBy("part").applyInArrow(_fit_part, "group string, " + ", ".join(f"{m} double" for m in moments))
    sums = sums.groupBy("group").agg(F.array(*(F.sum(m) for m in moments)).alias("sums"))
    sums = store(sums, "text-sums")
    fits = rows.where("NOT base_failed").select(*names).distinct()
    for name in names:
        fits = fits.join(sums.select(F.col("group").alias(name), F.col("sums").alias(f"sums_{name}")), name)
    fits = store(fits.select(names[0], arrow_udf(_solve, "array<double>")(*(f"sums_{name}" for name in names)).alias("fit")), "text-norms")

    rows = rows.join(fits, names[0], "left")
    n, off = len(VECTOR), [v - F.col("fit")[i] for i, v in enumerate(vector.values())]
    square = sum(off[i] * off[j] * F.col("fit")[n + n * i + j] for i in range(n) for j in range(n))
    distance = F.when(~F.col("base_failed"), F.sqrt(F.greatest(square, F.lit(0.0))))
    rows = rows.select("doc_id", *STATISTICS, "base_failed", distance.alias("distance"))
    return rows.withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= limit, F.lit(True)))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict for every row of ``documents``."""
    out = judge_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))
    first = ["doc_id", *STATISTICS[:5], "base_failed", "kept"]
    return out.select(*first, *(c for c in out.columns if c not in first))
