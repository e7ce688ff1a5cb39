"""Food-review text mining: feed parsing, sampling, cleaning, term statistics, sentiment, topics.

Two inputs carry the reviews: ``review_feed`` (the raw ``key: value`` dump, one row per
line) and ``reviews`` (the same data already structured). Word lists come from
``word_lists`` (stop words, lemmas, contractions and two sentiment lexicons).

Cleaning follows two levels. Light cleaning lower-cases, trims and deletes digits and
tags. Heavy cleaning then expands contractions, deletes punctuation, tokenises,
lemmatizes and removes stop words. Tokens are the shared intermediate: word, bigram,
matrix, association, topic and sentiment jobs all start from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_insights.functions.strings import strip_space
from spark_insights.operators import text as T
from spark_insights.operators.aggregates import attach_scalars
from spark_insights.operators.charts import histogram, width_histogram
from spark_insights.operators.ordering import competition_rank
from spark_insights.operators.quantiles import box_stats, describe, quantiles
from spark_insights.operators.sampling import pseudonymize, sample_exact
from spark_insights.operators.stats import loess_trend
from spark_insights.operators.sentiment import document_sentiment, rule_sentiment, token_scores
from spark_insights.operators.topics import fit_topics, topic_terms
from spark_insights.session import materialize, scratch_path
from spark_insights.sources.tables import read_table

SCORES = ("1.0", "2.0", "3.0", "4.0", "5.0")
LOW_SCORES = ("1.0", "2.0")
HIGH_SCORES = ("5.0",)

# Field keys of a feed record and the columns they become.
FEED_FIELDS = {
    "product/productId": "product_id",
    "review/userId": "user_id",
    "review/profileName": "profile_name",
    "review/helpfulness": "helpfulness",
    "review/score": "score",
    "review/time": "time",
    "review/summary": "summary",
    "review/text": "text",
}
RECORD_START = "product/productId"
FIELD_LINE = r"^((?:product|review)/\w+):"


# --------------------------------------------------------------------------- inputs

def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def word_list(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One named list of ``word_lists`` as (word, score, base)."""
    return read_table(spark, data_dir, "word_lists").where(F.col("list") == F.lit(name)).select("word", "score", "base")


def contraction_pairs(spark: SparkSession, data_dir: str) -> list[tuple[str, str]]:
    """The contractions of English, a short list, as (word, expansion) pairs for regex rules."""
    rows = word_list(spark, data_dir, "contraction").where(F.col("base").isNotNull()).collect()
    return [(r["word"], r["base"]) for r in rows]


# --------------------------------------------------------------------------- feed parsing

def parse_feed(feed: DataFrame, block_lines: int = 100_000) -> DataFrame:
    """Turn feed lines into one row per record: (feed_file, record_no, first_line, fields...).

    Lines are cleaned (trailing CR and edge white space removed, empty lines dropped). A
    line starting with ``product/`` or ``review/``, a word and a colon is a field line; any
    other line continues the previous field. Records start at ``product/productId``.

    Records and fields are numbered by running counts of start and field lines. Each file
    is cut into blocks of ``block_lines`` line numbers: running counts are taken within a
    block, and a small table of per-block totals supplies each block's offset, so no single
    task has to scan a whole file in order. A key's first occurrence wins; NULL is null.
    """
    line = strip_space(F.col("line"))
    lines = feed.select("feed_file", "line_no", line.alias("line")).where(F.col("line") != "")
    key = F.regexp_extract("line", FIELD_LINE, 1)
    lines = lines.withColumn("key", F.when(key != "", key)).withColumn(
        "value", F.when(F.col("key").isNotNull(), F.regexp_replace("line", FIELD_LINE + r"\s*", "")).otherwise(F.col("line")))
    lines = lines.withColumn("is_start", (F.col("key") == RECORD_START).cast("int")).fillna(0, ["is_start"]).withColumn(
        "is_field", F.col("key").isNotNull().cast("int")).withColumn(
        "block", F.floor(F.col("line_no") / block_lines).cast("long"))
    run = Window.partitionBy("feed_file", "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.withColumn("s_run", F.sum("is_start").over(run)).withColumn("f_run", F.sum("is_field").over(run))
    totals = lines.groupBy("feed_file", "block").agg(F.sum("is_start").alias("s_tot"), F.sum("is_field").alias("f_tot"))
    earlier = Window.partitionBy("feed_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("feed_file", "block",
                            F.coalesce(F.sum("s_tot").over(earlier), F.lit(0)).alias("s_off"),
                            F.coalesce(F.sum("f_tot").over(earlier), F.lit(0)).alias("f_off"))
    numbered = lines.join(offsets, ["feed_file", "block"]).select(
        "feed_file", "line_no", "key", "value",
        (F.col("s_off") + F.col("s_run")).cast("long").alias("record_no"),
        (F.col("f_off") + F.col("f_run")).cast("long").alias("field_no"))
    in_record = numbered.where(F.col("record_no") >= 1)
    fields = in_record.groupBy("feed_file", "record_no", "field_no").agg(
        F.max("key").alias("key"), F.min("line_no").alias("first_line"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "value"))), lambda s: s["value"]),
                     " ").alias("value"))
    picks = []
    for k, name in FEED_FIELDS.items():
        v = F.min_by(F.col("value"), F.when(F.col("key") == F.lit(k), F.col("field_no")))
        picks.append(v.alias(name))
    records = fields.groupBy("feed_file", "record_no").agg(F.min("first_line").alias("first_line"), *picks)
    return records.withColumns({name: F.nullif(F.col(name), F.lit("NULL")) for name in FEED_FIELDS.values()})


def number_records(records: DataFrame) -> DataFrame:
    """Global review ids 1..N in (feed_file, first line) order: per-file offsets plus record_no."""
    per_file = records.groupBy("feed_file").agg(F.max("record_no").alias("__n"))
    offsets = per_file.select("feed_file", F.coalesce(F.sum("__n").over(
        Window.orderBy("feed_file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__off"))
    return records.join(F.broadcast(offsets), "feed_file").withColumn(
        "review_id", (F.col("__off") + F.col("record_no")).cast("long")).drop("__off")


def parsed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return number_records(parse_feed(read_table(spark, data_dir, "review_feed")))


def review_feed_parse(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse the raw dump into one row per record, write it, and count lines outside any record."""
    feed = read_table(spark, data_dir, "review_feed")
    out = output_dir or scratch_path(spark, "review_feed_parse")
    parsed = number_records(parse_feed(feed)).select("review_id", "feed_file", "product_id", "user_id", "score", "text")
    parsed.write.mode("errorifexists").parquet(f"{out}/reviews")
    first = parse_feed(feed).groupBy("feed_file").agg(F.min("first_line").alias("__first"))
    cleaned = feed.where(strip_space("line") != "")
    orphan = cleaned.join(first, "feed_file", "left").where(
        F.col("__first").isNull() | (F.col("line_no") < F.col("__first"))).agg(F.count(F.lit(1)).alias("orphan_lines"))
    orphan.write.mode("errorifexists").parquet(f"{out}/orphan_line_count")
    return spark.read.parquet(f"{out}/reviews")


def record_problems(records: DataFrame) -> DataFrame:
    """(review_id, feed_file, problem) for each problem a parsed record has."""
    same = Window.partitionBy("feed_file", "product_id", "user_id", "score", "text").orderBy("review_id")
    r = records.withColumn("__dup", F.row_number().over(same) > 1)
    checks = [
        ("missing_product", F.col("product_id").isNull() | (F.col("product_id") == "")),
        ("missing_user", F.col("user_id").isNull() | F.col("user_id").isin("", "unknown")),
        ("bad_score", ~F.coalesce(F.col("score").isin(*SCORES), F.lit(False))),
        ("missing_text", F.col("text").isNull() | (F.regexp_replace("text", r"(?U)\s", "") == "")),
        ("repeated", F.col("__dup")),
    ]
    probs = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())
    return r.select("review_id", "feed_file", F.explode(probs).alias("problem"))


def review_record_validation(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Problems of parsed feed records, written as a quarantine table; clean records pass on."""
    out = output_dir or scratch_path(spark, "review_record_validation")
    recs = parsed_feed(spark, data_dir).select("review_id", "feed_file", "product_id", "user_id", "score", "text")
    probs = record_problems(recs)
    probs.write.mode("errorifexists").parquet(f"{out}/quarantine")
    q = spark.read.parquet(f"{out}/quarantine")
    recs.join(q.select("review_id").distinct(), "review_id", "left_anti").write.mode("errorifexists").parquet(
        f"{out}/clean_records")
    return q


# --------------------------------------------------------------------------- sampling and ids

def review_sample(spark: SparkSession, data_dir: str, n: int = 10_000, seed: int = 22) -> DataFrame:
    """Exactly min(n, rows) reviews, chosen by a seeded hash of review_id."""
    return sample_exact(reviews(spark, data_dir), n, "review_id", seed)


def pseudonymize_review_ids(spark: SparkSession, data_dir: str, seed: int = 22) -> DataFrame:
    """Product and user ids replaced by dense numbers in seeded random order."""
    r = reviews(spark, data_dir).select("review_id", "product_id", F.nullif("user_id", F.lit("NULL")).alias("user_id"),
                                        "score", "text")
    r = pseudonymize(r, "product_id", seed, "product_num")
    r = pseudonymize(r, "user_id", seed + 1, "user_num")
    return r.select("review_id", "product_num", "user_num", "score", "text")


# --------------------------------------------------------------------------- activity

def entity_counts(r: DataFrame) -> DataFrame:
    """(entity, c): reviews per product and per user (the string NULL left out)."""
    prod = r.groupBy("product_id").agg(F.count(F.lit(1)).alias("c")).select(F.lit("product").alias("entity"), "c")
    users = r.where(F.col("user_id").isNotNull() & (F.col("user_id") != "NULL")).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("c")).select(F.lit("user").alias("entity"), "c")
    return prod.unionByName(users)


def review_activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics of review counts per product and per reviewer."""
    return describe(entity_counts(reviews(spark, data_dir)), "c", ["entity"])


def reviews_per_product_histogram(spark: SparkSession, data_dir: str, product_width: int = 5,
                                  user_width: int = 1) -> DataFrame:
    """Histogram of reviews per product (width 5) and per reviewer (width 1), empty bins kept."""
    counts = entity_counts(reviews(spark, data_dir))
    width = F.when(F.col("entity") == "product", F.lit(product_width)).otherwise(F.lit(user_width))
    h = width_histogram(counts, "c", width, ["entity"])
    return h.select("entity", F.col("lower").cast("long").alias("lower"), F.col("upper").cast("long").alias("upper"), "count")


def popularity_score_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of reviews of products above vs not above the mean reviews-per-product."""
    r = reviews(spark, data_dir).select("product_id", "score")
    per = r.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    thr = per.agg(F.avg("n_reviews").alias("threshold"))
    labelled = attach_scalars(per, thr).withColumn(
        "class", F.when(F.col("n_reviews") > F.col("threshold"), "highly-reviewed").otherwise("not highly-reviewed"))
    scored = r.join(labelled.select("product_id", "class", "threshold"), "product_id").withColumn(
        "s", F.col("score").try_cast("double"))
    agg = scored.groupBy("class").agg(
        F.count_distinct("product_id").alias("products"), F.count(F.lit(1)).alias("reviews"),
        F.count("s").alias("scored"), F.avg("s").alias("mean_score"), F.stddev_samp("s").alias("sd_score"),
        F.first("threshold").alias("threshold"))
    med = quantiles(scored, "s", ["class"], [0.5], ["median_score"], with_n=False)
    return agg.join(med, "class", "left").select("class", "products", "reviews", "scored", "mean_score", "sd_score",
                                                 "median_score", "threshold")


# --------------------------------------------------------------------------- word counts

def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(review_id, score, words) for reviews with non-null text, counted before cleaning."""
    r = reviews(spark, data_dir).where(F.col("text").isNotNull())
    return r.select("review_id", strip_space("score").alias("score"), T.word_count("text").cast("int").alias("words"))


def word_count_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review length in words per trimmed star score."""
    w = word_counts(spark, data_dir).where(F.col("score").isNotNull() & (F.col("score") != "NULL"))
    mom = w.groupBy("score").agg(F.count(F.lit(1)).alias("reviews"), F.avg("words").alias("mean_words"),
                                 F.stddev_samp("words").alias("sd_words"))
    q = quantiles(w, "words", ["score"], [0.25, 0.5, 0.75], ["q1", "median", "q3"], with_n=False)
    return mom.join(q, "score", "left").select("score", "reviews", "mean_words", "sd_words", "q1", "median", "q3")


def word_count_trim(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """Reviews whose word count is at most mean + k SD (the bound computed from the data)."""
    w = word_counts(spark, data_dir)
    bound = w.agg((F.avg("words") + F.lit(k) * F.stddev_samp("words")).alias("bound"))
    return attach_scalars(w.select("review_id", "words"), bound).where(F.col("words") <= F.col("bound"))


def word_count_histogram(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    return histogram(word_counts(spark, data_dir), "words", bins)


# --------------------------------------------------------------------------- cleaning and tokens

def light_clean_frame(r: DataFrame) -> DataFrame:
    return r.select("review_id", T.light_clean("text").alias("clean_text"))


def light_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased, trimmed text with digits and tags deleted."""
    return light_clean_frame(reviews(spark, data_dir))


def heavy_tokens_frame(r: DataFrame, contractions: list[tuple[str, str]], lemmas: DataFrame,
                       stopwords: DataFrame, key: str = "review_id") -> DataFrame:
    """(key, pos, token) after expansion, punctuation removal, lemmas and stop words.

    Every token carries its review's ``key``, so counts by class or product need no join back.
    """
    arr = T.heavy_token_array(T.light_clean("text"), contractions)
    toks = T.tokenize_array(r.where(F.col("text").isNotNull()), key, arr)
    return T.remove_stopwords(T.lemmatize(toks, lemmas), stopwords)


def heavy_tokens(spark: SparkSession, data_dir: str, r: DataFrame | None = None, key: str = "review_id") -> DataFrame:
    r = reviews(spark, data_dir) if r is None else r
    return heavy_tokens_frame(r, contraction_pairs(spark, data_dir), word_list(spark, data_dir, "lemma"),
                              word_list(spark, data_dir, "stop_snowball"), key)


def heavy_clean_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavily cleaned word tokens per review with their original positions."""
    return heavy_tokens(spark, data_dir).select("review_id", "pos", "token")


def light_words(r: DataFrame) -> DataFrame:
    """(review_id, pos, word): words of the light-cleaned text, inner apostrophes kept."""
    return T.tokenize(r.where(F.col("text").isNotNull()), "review_id", T.light_clean("text"),
                      T.WORD_WITH_APOSTROPHES, "word")


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every cleaned token, ranked (ties share a rank)."""
    freq = materialize(T.frequencies(heavy_tokens(spark, data_dir)))
    return competition_rank(freq, "n").select("token", "n", "rank")


def score_class(score_col: str = "score") -> F.Column:
    s = strip_space(score_col)
    return F.when(s.isin(*LOW_SCORES), "low").when(s.isin(*HIGH_SCORES), "high")


def classed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews(spark, data_dir).withColumn("class", score_class()).where(F.col("class").isNotNull())


def top_terms_by_score_class(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """The most frequent cleaned tokens in low- and high-score reviews, ties kept."""
    toks = heavy_tokens(spark, data_dir, classed_reviews(spark, data_dir), "class")
    freq = materialize(T.frequencies(toks, "token", ["class"]))
    return competition_rank(freq, "n", ["class"]).where(F.col("rank") <= n).select("class", "token", "n", "rank")


def keyness_frame(tokens: DataFrame) -> DataFrame:
    """How strongly each token sets low-score reviews apart from high-score ones (log-likelihood ratio).

    The counts of both classes are compared with those expected if the token were equally frequent in
    both. The sign is negative for tokens that are more frequent in high-score reviews.

    Args:
        tokens: ``class`` ('low' or 'high') and ``token``, one row per occurrence.

    Returns:
        ``token``, ``low_n``, ``high_n`` and ``keyness``, rounded to 4 decimals.
    """
    counts = materialize(tokens.groupBy("token").agg(
        F.count_if(F.col("class") == "low").alias("low_n"), F.count_if(F.col("class") == "high").alias("high_n")))
    totals = counts.agg(F.sum("low_n").cast("double").alias("low"), F.sum("high_n").cast("double").alias("high"))
    share = (F.col("low_n") + F.col("high_n")) / (F.col("low") + F.col("high"))

    def part(n: str, total: str):
        return F.when(F.col(n) > 0, F.col(n) * F.ln(F.col(n) / (F.col(total) * share))).otherwise(0.0)
    more_in_high = F.col("high_n") * F.col("low") > F.col("low_n") * F.col("high")
    keyness = 2 * (part("low_n", "low") + part("high_n", "high")) * F.when(more_in_high, -1).otherwise(1)
    return attach_scalars(counts, totals).select("token", "low_n", "high_n", F.round(keyness, 4).alias("keyness"))


def distinctive_terms_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which cleaned words set low-score reviews apart from high-score ones."""
    return keyness_frame(heavy_tokens(spark, data_dir, classed_reviews(spark, data_dir), "class"))


def bigrams_frame(spark: SparkSession, data_dir: str, r: DataFrame, clean: bool = True, key: str = "review_id") -> DataFrame:
    """(key, pos, word1, word2) of light-cleaned words; stop pairs dropped and lemmatized if ``clean``."""
    words = T.word_arrays(r.where(F.col("text").isNotNull()), key, T.light_clean("text"))
    pairs = T.adjacent_pairs(words, key)
    if clean:
        pairs = T.filter_pairs_by_stopwords(pairs, word_list(spark, data_dir, "stop_snowball"))
        pairs = T.lemmatize_pairs(pairs, word_list(spark, data_dir, "lemma"))
    return pairs


def bigram_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of adjacent word pairs without stop words, lemmatized."""
    pairs = bigrams_frame(spark, data_dir, reviews(spark, data_dir))
    return pairs.groupBy("word1", "word2").agg(F.count(F.lit(1)).alias("n"))


def raw_bigram_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of adjacent word pairs of lightly cleaned text."""
    pairs = bigrams_frame(spark, data_dir, reviews(spark, data_dir), clean=False)
    return pairs.groupBy("word1", "word2").agg(F.count(F.lit(1)).alias("n"))


def top_bigrams_by_score_class(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """The most frequent cleaned bigrams in low- and high-score reviews, ties kept."""
    pairs = bigrams_frame(spark, data_dir, classed_reviews(spark, data_dir), key="class")
    freq = materialize(pairs.groupBy("class", F.concat_ws(" ", "word1", "word2").alias("bigram")).agg(
        F.count(F.lit(1)).alias("n")))
    return competition_rank(freq, "n", ["class"]).where(F.col("rank") <= n).select("class", "bigram", "n", "rank")


def word_cloud_weights(spark: SparkSession, data_dir: str, min_freq: int = 500) -> DataFrame:
    """Tokens used at least ``min_freq`` times, weighted by count over the top count."""
    freq = materialize(T.frequencies(heavy_tokens(spark, data_dir)))
    top = freq.agg(F.max("n").alias("__max"))
    return attach_scalars(freq.where(F.col("n") >= min_freq), top).select(
        "token", "n", (F.col("n") / F.col("__max")).alias("weight"))


# --------------------------------------------------------------------------- matrices

def term_counts(spark: SparkSession, data_dir: str, r: DataFrame | None = None) -> DataFrame:
    return T.term_counts(heavy_tokens(spark, data_dir, r), "review_id")


def document_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(review_id, term, n) for every term present in a review."""
    return term_counts(spark, data_dir)


def document_term_table(spark: SparkSession, data_dir: str, terms: list[str] | None = None, top: int = 20) -> DataFrame:
    """Dense zero-filled review-by-term table over ``terms`` (default: the ``top`` most frequent).

    The term list bounds the output width; it is fixed before the pivot so Spark does not
    run a discovery pass.
    """
    counts = materialize(term_counts(spark, data_dir))
    if terms is None:
        tot = counts.groupBy("term").agg(F.sum("n").alias("__t"))
        terms = [r[0] for r in tot.orderBy(F.desc("__t"), "term").limit(top).collect()]
    docs = counts.select("review_id").distinct()
    chosen = counts.where(F.col("term").isin(terms))
    wide = chosen.groupBy("review_id").pivot("term", terms).agg(F.coalesce(F.sum("n"), F.lit(0)))
    out = docs.join(wide, "review_id", "left")
    return out.fillna(0, subset=[c for c in out.columns if c != "review_id"])


def tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """tf, idf (natural log, unsmoothed) and tf-idf per review and cleaned word."""
    return T.tf_idf(materialize(term_counts(spark, data_dir)), "review_id")


def class_reviews(spark: SparkSession, data_dir: str, cls: str) -> DataFrame:
    r = reviews(spark, data_dir)
    if cls == "all":
        return r
    if cls not in ("high", "low"):
        raise ValueError("class must be 'all', 'high' or 'low'")
    return r.where(score_class() == F.lit(cls))


def frequent_terms(spark: SparkSession, data_dir: str, cls: str = "all", min_count: int | None = None) -> DataFrame:
    """Cleaned words whose total count in the chosen reviews reaches ``min_count``."""
    default = {"all": 1000, "high": 500, "low": 300}
    threshold = default[cls] if min_count is None else min_count
    counts = term_counts(spark, data_dir, class_reviews(spark, data_dir, cls))
    return counts.groupBy("term").agg(F.sum("n").alias("n")).where(F.col("n") >= threshold)


def term_associations(spark: SparkSession, data_dir: str, target: str = "find", min_corr: float = 0.15,
                      cls: str = "all") -> DataFrame:
    """Words whose per-review counts correlate with ``target``'s counts at ``min_corr`` or more."""
    counts = materialize(term_counts(spark, data_dir, class_reviews(spark, data_dir, cls)))
    return T.term_associations(counts, "review_id", target, min_corr)


def topic_model_terms(spark: SparkSession, data_dir: str, k: int = 15, seed: int = 2025, top: int = 5,
                      max_iter: int = 20) -> DataFrame:
    """Top terms and their probabilities for each topic of a seeded k-topic LDA fit."""
    counts = materialize(term_counts(spark, data_dir))
    model, vocab = fit_topics(counts, "review_id", k, seed, max_iter)
    return topic_terms(model, vocab, top)


# --------------------------------------------------------------------------- sentiment

def vader_frame(spark: SparkSession, data_dir: str, r: DataFrame | None = None) -> DataFrame:
    r = reviews(spark, data_dir) if r is None else r
    docs = r.select("review_id", T.light_clean("text", keep_case=True).alias("clean_text"))
    return rule_sentiment(docs, "review_id", "clean_text", word_list(spark, data_dir, "vader"))


def vader_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based compound, positive, neutral and negative scores per review."""
    return vader_frame(spark, data_dir)


def sentiment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive, neutral and negative shares per review in long form, values outside [0, 1] dropped."""
    v = vader_frame(spark, data_dir)
    long = v.select("review_id", F.explode(F.array(
        F.struct(F.lit("Positive").alias("sentiment"), F.lit(1).alias("sentiment_rank"), F.col("pos").alias("proportion")),
        F.struct(F.lit("Neutral").alias("sentiment"), F.lit(2).alias("sentiment_rank"), F.col("neu").alias("proportion")),
        F.struct(F.lit("Negative").alias("sentiment"), F.lit(3).alias("sentiment_rank"), F.col("neg").alias("proportion")),
    )).alias("s")).select("review_id", "s.sentiment", "s.sentiment_rank", "s.proportion")
    return long.where(F.col("proportion").isNotNull() & (F.col("proportion") >= 0) & (F.col("proportion") <= 1))


def afinn_scores_frame(spark: SparkSession, data_dir: str, r: DataFrame | None = None) -> DataFrame:
    return token_scores(heavy_tokens(spark, data_dir, r), word_list(spark, data_dir, "afinn").select("word", "score"))


def afinn_token_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned token matched to the AFINN-style list, with its score."""
    return afinn_scores_frame(spark, data_dir).select("review_id", "pos", "token", "score")


def afinn_document_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean matched score per review and its direction."""
    return document_sentiment(afinn_scores_frame(spark, data_dir), "review_id").select(
        "review_id", "matches", "sentiment", "direction")


def product_sentiment_frame(r: DataFrame, sentiments: DataFrame) -> DataFrame:
    """Reviews per product and the mean of their sentiments; the most-reviewed product is ``hot``.

    Args:
        r: ``review_id`` and ``product_id``, one row per review.
        sentiments: ``review_id`` and ``sentiment`` of the reviews that have one.

    Returns:
        ``product_id``, ``reviews``, ``scored`` (those with a sentiment), ``mean_sentiment`` (null if
        there are none) and ``hot``, true for one product, ties to the smallest id.
    """
    products = materialize(r.join(sentiments.select("review_id", "sentiment"), "review_id", "left").groupBy("product_id").agg(
        F.count("*").alias("reviews"), F.count("sentiment").alias("scored"), F.avg("sentiment").alias("mean_sentiment")))
    top = products.agg(F.min(F.struct((-F.col("reviews")).alias("n"), "product_id")).alias("top"))
    return attach_scalars(products, top).select(
        "product_id", "reviews", "scored", "mean_sentiment", F.col("product_id").eqNullSafe(F.col("top.product_id")).alias("hot"))


def product_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review sentiment and number of reviews per product."""
    r = reviews(spark, data_dir).select("review_id", "product_id")
    return product_sentiment_frame(r, afinn_document_sentiment(spark, data_dir))


def sentiment_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of review sentiment per trimmed star score: mean, SD and box statistics."""
    r = reviews(spark, data_dir)
    doc = materialize(afinn_document_sentiment(spark, data_dir).join(
        r.select("review_id", strip_space("score").alias("score")), "review_id").where(
        F.col("score").isNotNull() & (F.col("score") != "NULL")).select("review_id", "score", "sentiment"))
    mom = doc.groupBy("score").agg(F.count(F.lit(1)).alias("reviews"), F.avg("sentiment").alias("mean"),
                                   F.stddev_samp("sentiment").alias("sd"))
    box = box_stats(doc, "sentiment", ["score"]).select("score", "q1", "median", "q3", "lower", "upper")
    return mom.join(box, "score", "left")


def sentiment_length_trend(spark: SparkSession, data_dir: str, points: int = 80, span: float = 0.75) -> DataFrame:
    """LOESS trend of review sentiment against review length, one point per review."""
    doc = materialize(afinn_document_sentiment(spark, data_dir).join(word_counts(spark, data_dir), "review_id").select(
        "review_id", "words", "sentiment"))
    return loess_trend(doc, "words", "sentiment", points, span)


# --------------------------------------------------------------------------- comparisons and report

def cleaning_sensitivity(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """Top words with heavy cleaning beside the top words with light cleaning only."""
    r = reviews(spark, data_dir)
    heavy = competition_rank(materialize(T.frequencies(heavy_tokens(spark, data_dir, r))), "n").where(F.col("rank") <= n).select(
        F.col("token").alias("word"), F.col("n").alias("heavy_n"), F.col("rank").alias("heavy_rank"))
    light = competition_rank(materialize(T.frequencies(light_words(r), "word")), "n").where(F.col("rank") <= n).select(
        "word", F.col("n").alias("light_n"), F.col("rank").alias("light_rank"))
    return heavy.join(light, "word", "full").select("word", "heavy_n", "heavy_rank", "light_n", "light_rank")


def topic_cleaning_sensitivity(spark: SparkSession, data_dir: str, k: int = 15, seed: int = 2025, top: int = 15,
                               max_iter: int = 20) -> DataFrame:
    """Top terms of two topic models, on heavily and on lightly cleaned reviews, to see what cleaning changes."""
    r = reviews(spark, data_dir)
    words = {"heavy": (heavy_tokens(spark, data_dir, r), "token"), "light": (light_words(r), "word")}
    out = None
    for cleaning, (tokens, col) in words.items():
        model, vocabulary = fit_topics(materialize(T.term_counts(tokens, "review_id", col)), "review_id", k, seed, max_iter)
        terms = topic_terms(model, vocabulary, top).select(F.lit(cleaning).alias("cleaning"), "topic", "rank", "term", "beta")
        out = terms if out is None else out.unionByName(terms)
    return out


def review_text_mining_report(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                              sample_size: int = 10_000, seed: int = 22) -> DataFrame:
    """The text-mining notebook end to end over a seeded sample of parsed feed records.

    Parses the feed, samples, explores, cleans, counts words and bigrams, associates
    terms, fits topics and scores sentiment; each result is written under ``output_dir``.
    Returns an index of written results with their row counts.
    """
    from spark_insights.plans.retail import _write_reports
    out = output_dir or scratch_path(spark, "review_text_mining_report")
    parsed = parsed_feed(spark, data_dir).select("review_id", "product_id", "user_id", "score", "text")
    sample_exact(parsed, sample_size, "review_id", seed).write.parquet(f"{out}/sample")
    s = spark.read.parquet(f"{out}/sample")
    toks = heavy_tokens(spark, data_dir, s)
    toks.write.parquet(f"{out}/tokens")
    toks = spark.read.parquet(f"{out}/tokens")
    counts = T.term_counts(toks, "review_id")
    words = s.where(F.col("text").isNotNull()).select("review_id", T.word_count("text").alias("words"))
    reports = {
        "activity": describe(entity_counts(s.withColumn("user_id", F.coalesce("user_id", F.lit("NULL")))), "c", ["entity"]),
        "word_counts": describe(words, "words"),
        "word_frequencies": competition_rank(T.frequencies(toks), "n"),
        "bigram_frequencies": bigrams_frame(spark, data_dir, s).groupBy("word1", "word2").agg(
            F.count(F.lit(1)).alias("n")),
        "tf_idf": T.tf_idf(counts, "review_id"),
        "associations": T.term_associations(counts, "review_id", "find", 0.15),
        "vader": vader_frame(spark, data_dir, s),
        "afinn": document_sentiment(token_scores(toks, word_list(spark, data_dir, "afinn")), "review_id"),
    }
    index = _write_reports(spark, reports, out)
    model, vocab = fit_topics(counts, "review_id", 15, 2025, 20)
    topics = topic_terms(model, vocab, 5)
    topics.write.parquet(f"{out}/topics")
    return index.unionByName(spark.createDataFrame([("topics", f"{out}/topics", topics.count())], index.schema))


# Reference SQL (DuckDB): light cleaning of review text.
LIGHT_CLEAN_TEXT_SQL = r"""
SELECT review_id,
       regexp_replace(regexp_replace(regexp_replace(lower(text), '^\s+|\s+$', '', 'g'), '\pN', '', 'g'),
                      '<[^>]*>', '', 'g') AS clean_text
FROM reviews
"""

# Reference SQL (DuckDB): words per review by trimmed score.
WORD_COUNT_BY_SCORE_SQL = r"""
WITH w AS (SELECT regexp_replace(score, '^\s+|\s+$', '', 'g') AS score,
                  len(regexp_extract_all(text, '[\pL\pM\pN\p{Pc}]+')) AS words
           FROM reviews WHERE text IS NOT NULL)
SELECT score, count(*) AS reviews, avg(words) AS mean_words, stddev_samp(words) AS sd_words,
       quantile_cont(words, 0.25) AS q1, quantile_cont(words, 0.5) AS median, quantile_cont(words, 0.75) AS q3
FROM w WHERE score IS NOT NULL AND score <> 'NULL' GROUP BY score
"""

# Reference SQL (DuckDB): reviews within mean + 3 SD words.
WORD_COUNT_TRIM_SQL = r"""
WITH w AS (SELECT review_id, CAST(len(regexp_extract_all(text, '[\pL\pM\pN\p{Pc}]+')) AS INTEGER) AS words
           FROM reviews WHERE text IS NOT NULL),
b AS (SELECT avg(words) + 3 * stddev_samp(words) AS bound FROM w)
SELECT review_id, words, bound FROM w, b WHERE words <= bound
"""

# Reference SQL (DuckDB): histogram of reviews per product (width 5) and per user (width 1).
REVIEWS_PER_PRODUCT_HISTOGRAM_SQL = r"""
WITH c AS (SELECT 'product' AS entity, 5 AS w, count(*) AS c FROM reviews GROUP BY product_id
           UNION ALL
           SELECT 'user', 1, count(*) FROM reviews WHERE user_id IS NOT NULL AND user_id <> 'NULL' GROUP BY user_id),
b AS (SELECT entity, w, CAST(floor(c / w) AS BIGINT) AS b FROM c),
n AS (SELECT entity, b, count(*) AS n FROM b GROUP BY entity, b),
r AS (SELECT entity, any_value(w) AS w, min(b) AS lo, max(b) AS hi FROM b GROUP BY entity),
g AS (SELECT entity, w, unnest(range(lo, hi + 1)) AS b FROM r)
SELECT g.entity, CAST(g.b * g.w AS BIGINT) AS lower, CAST((g.b + 1) * g.w AS BIGINT) AS upper,
       CAST(coalesce(n.n, 0) AS BIGINT) AS count
FROM g LEFT JOIN n USING (entity, b)
"""

# Reference SQL (DuckDB): adjacent word pairs of lightly cleaned text.
RAW_BIGRAM_FREQUENCIES_SQL = r"""
WITH c AS (SELECT review_id,
                  regexp_replace(regexp_replace(regexp_replace(lower(text), '^\s+|\s+$', '', 'g'), '\pN', '', 'g'),
                                 '<[^>]*>', '', 'g') AS t
           FROM reviews WHERE text IS NOT NULL),
w AS (SELECT review_id, regexp_extract_all(t, '[\pL\pM\pN]+(?:''[\pL\pM\pN]+)*') AS words FROM c),
p AS (SELECT words[i] AS word1, words[i + 1] AS word2 FROM w, range(1, len(words)) r(i))
SELECT word1, word2, count(*) AS n FROM p GROUP BY word1, word2
"""

# Reference SQL (DuckDB): review scores of products above vs not above the mean review count.
POPULARITY_SCORE_COMPARISON_SQL = r"""
WITH per AS (SELECT product_id, count(*) AS n FROM reviews GROUP BY product_id),
t AS (SELECT avg(n) AS threshold FROM per),
r AS (SELECT r.product_id, TRY_CAST(r.score AS DOUBLE) AS s,
             CASE WHEN per.n > t.threshold THEN 'highly-reviewed' ELSE 'not highly-reviewed' END AS class, t.threshold
      FROM reviews r JOIN per USING (product_id), t)
SELECT class, count(DISTINCT product_id) AS products, count(*) AS reviews, count(s) AS scored, avg(s) AS mean_score,
       stddev_samp(s) AS sd_score, median(s) AS median_score, any_value(threshold) AS threshold
FROM r GROUP BY class
"""


def _activity_sql() -> str:
    from spark_insights.plans.retail import describe_sql
    return describe_sql("SELECT 'product' AS entity, CAST(count(*) AS DOUBLE) AS x FROM reviews GROUP BY product_id "
                        "UNION ALL SELECT 'user', CAST(count(*) AS DOUBLE) FROM reviews "
                        "WHERE user_id IS NOT NULL AND user_id <> 'NULL' GROUP BY user_id", "entity")


# Reference SQL (DuckDB): distribution of reviews per product and per reviewer.
REVIEW_ACTIVITY_STATS_SQL = _activity_sql()
