"""Text mining on Spark: cleaning, tokens, n-grams, term counts, tf-idf and term associations.

Text stays in its rows: cleaning is chained regex expressions, tokenising is a generator
(``posexplode``) over regex matches, and lexicon lookups are broadcast joins against
small word lists. The first shuffle is the (document, term) count, which every matrix,
weighting and association step shares.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_insights.operators.joins import bounded_broadcast

# Runs of Unicode word characters (letters, marks, digits, connector punctuation).
WORD_CHARS = r"(?U)\w+"
# Runs of Unicode letters, combining marks and decimal digits.
TOKEN = r"[\p{L}\p{M}\p{Nd}]+"
# The same runs with single apostrophes allowed inside ("don't" is one word).
WORD_WITH_APOSTROPHES = r"[\p{L}\p{M}\p{Nd}]+(?:'[\p{L}\p{M}\p{Nd}]+)*"
# Every Unicode punctuation or symbol character.
PUNCT_OR_SYMBOL = r"[\p{P}\p{S}]"
# A tag: from '<' to the next '>'.
TAG = r"<[^>]*>"
# A chunk: a maximal run of token characters, punctuation and symbols. Chunk edges are
# never letters, so contraction rules and punctuation deletion can run chunk by chunk.
CHUNK = r"[\p{L}\p{M}\p{Nd}\p{P}\p{S}]+"


def word_count(text: Column | str) -> Column:
    """Number of maximal runs of Unicode word characters; null text stays null."""
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_count(t, F.lit(WORD_CHARS))


def light_clean(text: Column | str, tag_replacement: str = "", keep_case: bool = False) -> Column:
    """Lower-case (unless ``keep_case``), trim, delete decimal digits, delete tags -- in that order."""
    t = F.col(text) if isinstance(text, str) else text
    t = t if keep_case else F.lower(t)
    t = F.regexp_replace(t, r"(?U)^\s+|\s+$", "")
    t = F.regexp_replace(t, r"\p{Nd}", "")
    return F.regexp_replace(t, TAG, tag_replacement)


def expand_contractions(text: Column, contractions: Sequence[tuple[str, str]]) -> Column:
    """Replace each contraction not touching a letter on either side by its expansion.

    Longer contractions are replaced first so that none is cut short by a shorter one.
    """
    out = text
    for word, base in sorted(contractions, key=lambda wb: (-len(wb[0]), wb[0])):
        pattern = r"(?<!\p{L})" + _regex_escape(word) + r"(?!\p{L})"
        out = F.regexp_replace(out, pattern, base.replace("\\", "\\\\").replace("$", "\\$"))
    return out


def _regex_escape(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in s)


def strip_punctuation(text: Column) -> Column:
    """Delete punctuation and symbols with nothing in their place ('k-cup' becomes 'kcup')."""
    return F.regexp_replace(text, PUNCT_OR_SYMBOL, "")


def tokenize(df: DataFrame, id_col: str, text: Column, pattern: str = TOKEN, name: str = "token") -> DataFrame:
    """One row per regex match of ``text``, numbered ``pos`` 1, 2, ... within its document."""
    return df.select(id_col, F.posexplode(F.regexp_extract_all(text, F.lit(f"({pattern})"), 1)).alias("pos", name)).select(
        id_col, (F.col("pos") + 1).cast("int").alias("pos"), name)


def heavy_token_array(text: Column, contractions: Sequence[tuple[str, str]]) -> Column:
    """Tokens of ``text`` after contraction expansion and punctuation deletion, as an array.

    Equivalent to expanding contractions over the whole text, deleting punctuation and
    symbols, then taking runs of letters, marks and digits; but the contraction rules run
    only on the chunks that contain an apostrophe, which are few.
    """
    chunks = F.regexp_extract_all(text, F.lit(f"({CHUNK})"), 1)

    def per_chunk(c: Column) -> Column:
        expanded = F.when(F.instr(c, "'") > 0, expand_contractions(c, contractions)).otherwise(c)
        return F.regexp_extract_all(strip_punctuation(expanded), F.lit(f"({TOKEN})"), 1)
    return F.flatten(F.transform(chunks, per_chunk))


def tokenize_array(df: DataFrame, id_col: str, tokens: Column, name: str = "token") -> DataFrame:
    """One row per element of a token array, numbered ``pos`` 1, 2, ... within its document."""
    return df.select(id_col, F.posexplode(tokens).alias("pos", name)).select(
        id_col, (F.col("pos") + 1).cast("int").alias("pos"), name)


def lemmatize(tokens: DataFrame, lemmas: DataFrame, col: str = "token") -> DataFrame:
    """Replace tokens found in the lemma list (``word``, ``base``) by their base."""
    lex = bounded_broadcast(lemmas.select(F.col("word").alias("__lw"), F.col("base").alias("__lb")))
    out = tokens.join(lex, tokens[col] == F.col("__lw"), "left")
    return out.withColumn(col, F.coalesce(F.col("__lb"), F.col(col))).drop("__lw", "__lb")


def remove_stopwords(tokens: DataFrame, stopwords: DataFrame, col: str = "token") -> DataFrame:
    """Drop tokens that appear in the stop list (a frame with a ``word`` column)."""
    stop = bounded_broadcast(stopwords.select(F.col("word").alias("__sw")).distinct())
    return tokens.join(stop, tokens[col] == F.col("__sw"), "left_anti")


def word_arrays(df: DataFrame, id_col: str, text: Column, pattern: str = WORD_WITH_APOSTROPHES) -> DataFrame:
    return df.select(id_col, F.regexp_extract_all(text, F.lit(f"({pattern})"), 1).alias("words"))


def adjacent_pairs(words: DataFrame, id_col: str, arr: str = "words") -> DataFrame:
    """Consecutive word pairs within each document's word array; no pair spans documents."""
    n = F.size(arr)
    m = F.greatest(n - 1, F.lit(0))
    pairs = F.arrays_zip(F.slice(arr, 1, m), F.slice(arr, 2, m))
    return words.select(id_col, F.posexplode(pairs).alias("pos", "p")).select(
        id_col, (F.col("pos") + 1).cast("int").alias("pos"), F.col("p.0").alias("word1"), F.col("p.1").alias("word2"))


def filter_pairs_by_stopwords(pairs: DataFrame, stopwords: DataFrame) -> DataFrame:
    stop = bounded_broadcast(stopwords.select(F.col("word").alias("__sw")).distinct())
    out = pairs.join(stop, pairs["word1"] == F.col("__sw"), "left_anti")
    return out.join(stop, out["word2"] == F.col("__sw"), "left_anti")


def lemmatize_pairs(pairs: DataFrame, lemmas: DataFrame) -> DataFrame:
    return lemmatize(lemmatize(pairs, lemmas, "word1"), lemmas, "word2")


def term_counts(tokens: DataFrame, id_col: str, col: str = "token", name: str = "term") -> DataFrame:
    """Sparse document-term counts: one row per (document, term) present."""
    return tokens.groupBy(id_col, F.col(col).alias(name)).agg(F.count(F.lit(1)).alias("n"))


def frequencies(tokens: DataFrame, col: str = "token", by: Sequence[str] = ()) -> DataFrame:
    return tokens.groupBy(*by, col).agg(F.count(F.lit(1)).alias("n"))


def tf_idf(counts: DataFrame, id_col: str, term: str = "term") -> DataFrame:
    """tf = n / document total; idf = ln(N / df), natural log, no smoothing."""
    totals = counts.groupBy(id_col).agg(F.sum("n").alias("__total"))
    dfreq = counts.groupBy(term).agg(F.count(F.lit(1)).alias("__df"))
    n_docs = totals.agg(F.count(F.lit(1)).alias("__N"))
    from spark_insights.operators.aggregates import attach_scalars
    idf = attach_scalars(dfreq, n_docs).select(term, F.ln(F.col("__N") / F.col("__df")).alias("idf"))
    out = counts.join(totals, id_col).join(idf, term)
    tf = F.col("n") / F.col("__total")
    return out.select(id_col, term, "n", tf.alias("tf"), "idf", (tf * F.col("idf")).alias("tf_idf"))


def term_associations(counts: DataFrame, id_col: str, target: str, min_corr: float, term: str = "term",
                      digits: int = 2) -> DataFrame:
    """Terms whose per-document counts correlate with ``target``'s counts at ``min_corr`` or more.

    Documents without a term count as zero. The correlation comes from sparse sums:
    ``r = (N Sxy - Sx Sy) / sqrt((N Sxx - Sx^2)(N Syy - Sy^2))``, where only documents
    holding both terms contribute to ``Sxy``. Rounded half to even.
    """
    from spark_insights.operators.aggregates import attach_scalars
    n_docs = counts.select(id_col).distinct().agg(F.count(F.lit(1)).alias("__N"))
    tgt = counts.where(F.col(term) == F.lit(target)).select(id_col, F.col("n").alias("__y"))
    ty = tgt.agg(F.sum("__y").alias("__sy"), F.sum(F.col("__y") * F.col("__y")).alias("__syy"),
                 F.count(F.lit(1)).alias("__ny"))
    sums = counts.where(F.col(term) != F.lit(target)).groupBy(term).agg(
        F.sum("n").alias("__sx"), F.sum(F.col("n") * F.col("n")).alias("__sxx"))
    cross = counts.join(tgt, id_col).groupBy(term).agg(F.sum(F.col("n") * F.col("__y")).alias("__sxy"))
    joined = attach_scalars(attach_scalars(sums.join(cross, term, "left"), ty), n_docs).where(F.col("__ny") > 0)
    N = F.col("__N").cast("double")
    num = N * F.coalesce(F.col("__sxy"), F.lit(0)) - F.col("__sx") * F.col("__sy")
    den = F.sqrt((N * F.col("__sxx") - F.col("__sx") * F.col("__sx")) * (N * F.col("__syy") - F.col("__sy") * F.col("__sy")))
    r = F.when(den > 0, num / den)
    out = joined.select(F.lit(target).alias("target"), term, F.bround(r, digits).alias("corr"))
    return out.where(F.col("corr").isNotNull() & (F.col("corr") >= min_corr))


def ngrams(words: DataFrame, id_col: str, n: int = 2, arr: str = "words", sep: str = " ") -> DataFrame:
    """Runs of ``n`` consecutive words within each document's word array, joined by ``sep``.

    Documents with fewer than ``n`` words give no rows; no n-gram spans two documents.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    count = F.greatest(F.size(arr) - (n - 1), F.lit(0))
    grams = F.transform(F.sequence(F.lit(1), F.greatest(count, F.lit(1))),
                        lambda i: F.array_join(F.slice(F.col(arr), i, n), sep))
    exploded = words.select(id_col, count.alias("__k"), F.posexplode(grams).alias("pos", "ngram"))
    return exploded.where(F.col("pos") < F.col("__k")).select(id_col, (F.col("pos") + 1).cast("int").alias("pos"), "ngram")
