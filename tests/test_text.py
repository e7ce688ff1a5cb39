from pyspark.sql import functions as F

from spark_insights.operators import text as T
from spark_insights.plans import reviews as R


def _docs(spark, rows):
    return spark.createDataFrame(rows, "review_id long, text string")


def test_word_count(spark):
    df = _docs(spark, [(1, "naïve don't stop"), (2, ""), (3, None)])
    got = [r[0] for r in df.orderBy("review_id").select(T.word_count("text")).collect()]
    assert got == [4, 0, None]


def test_light_clean(spark):
    df = _docs(spark, [(1, "  Good<br />BAD 42 Café  "), (2, None)])
    got = [r[0] for r in df.orderBy("review_id").select(T.light_clean("text")).collect()]
    assert got == ["goodbad  café", None]


def test_heavy_tokens(spark):
    contractions = [("don't", "do not"), ("it's", "it is")]
    lemmas = spark.createDataFrame([("cups", "cup", None)], "word string, base string, score double").select("word", "base")
    stop = spark.createDataFrame([("do",), ("not",), ("it",), ("is",), ("the",)], "word string")
    df = _docs(spark, [(1, "I don't like the K-Cup cups, it's 3 cups"), (2, ""), (3, "xdon't")])
    toks = R.heavy_tokens_frame(df, contractions, lemmas, stop).orderBy("review_id", "pos").collect()
    assert [(r.review_id, r.pos, r.token) for r in toks] == [
        (1, 1, "i"), (1, 4, "like"), (1, 6, "kcup"), (1, 7, "cup"), (1, 10, "cup"), (3, 1, "xdont")]


def test_bigrams_never_span_documents(spark):
    df = _docs(spark, [(1, "one"), (2, "alpha beta gamma"), (3, "don't stop")])
    words = T.word_arrays(df, "review_id", T.light_clean("text"))
    pairs = T.adjacent_pairs(words, "review_id").orderBy("review_id", "pos").collect()
    assert [(r.review_id, r.word1, r.word2) for r in pairs] == [(2, "alpha", "beta"), (2, "beta", "gamma"), (3, "don't", "stop")]


def test_term_association_golden(spark):
    rows = [(1, "a", 2), (1, "t", 1), (3, "a", 1), (3, "t", 1), (2, "z", 1), (4, "z", 1)]
    counts = spark.createDataFrame(rows, "review_id long, term string, n long")
    out = {r.term: r.corr for r in T.term_associations(counts, "review_id", "t", 0.15).collect()}
    assert out == {"a": 0.90}


def test_tf_idf(spark):
    counts = spark.createDataFrame([(1, "a", 2), (1, "b", 2), (2, "a", 1)], "review_id long, term string, n long")
    got = {(r.review_id, r.term): (r.tf, r.idf) for r in T.tf_idf(counts, "review_id").collect()}
    import math
    assert got[(1, "a")] == (0.5, 0.0)
    assert got[(1, "b")][1] == math.log(2)


def test_queries_on_tables(spark, sf):
    wf = R.word_frequencies(spark, sf)
    top = wf.orderBy("rank", "token").first()
    assert top["rank"] == 1 and top.n == wf.agg(F.max("n")).first()[0]
    tt = R.top_terms_by_score_class(spark, sf).groupBy("class").count().collect()
    assert {r["class"] for r in tt} <= {"low", "high"} and all(r["count"] >= 25 for r in tt)


def test_associations_and_tf_idf_brute_force(spark, sf):
    import numpy as np
    counts = R.term_counts(spark, sf).toPandas()
    target = counts.groupby("term")["n"].sum().sort_values(ascending=False).index[5]
    got = {r.term: r.corr for r in T.term_associations(spark.createDataFrame(counts), "review_id", target, 0.1).collect()}
    dense = counts.pivot_table(index="review_id", columns="term", values="n", fill_value=0)
    y = dense[target].to_numpy(float)
    expected = {}
    for term in dense.columns:
        if term == target:
            continue
        x = dense[term].to_numpy(float)
        if x.std() == 0:
            continue
        r = round(float(np.corrcoef(x, y)[0, 1]), 2)
        if r >= 0.1:
            expected[term] = r
    assert got.keys() == expected.keys()
    assert all(abs(got[t] - expected[t]) < 1e-9 for t in got)
    tf = T.tf_idf(spark.createDataFrame(counts), "review_id").toPandas().set_index(["review_id", "term"])
    totals = counts.groupby("review_id")["n"].transform("sum")
    dfreq = counts.groupby("term")["review_id"].transform("count")
    n_docs = counts["review_id"].nunique()
    ref = counts.assign(tf=counts["n"] / totals, idf=np.log(n_docs / dfreq)).set_index(["review_id", "term"])
    joined = tf.join(ref[["tf", "idf"]], rsuffix="_ref")
    assert np.allclose(joined["tf"], joined["tf_ref"]) and np.allclose(joined["idf"], joined["idf_ref"])


def test_heavy_tokens_brute_force(spark, sf):
    import regex
    r = R.reviews(spark, sf).select("review_id", "text").toPandas()
    lists = R.read_table(spark, sf, "word_lists").toPandas()
    contractions = sorted(lists[lists.list == "contraction"][["word", "base"]].itertuples(index=False),
                          key=lambda wb: (-len(wb[0]), wb[0]))
    lemma = dict(lists[lists.list == "lemma"][["word", "base"]].itertuples(index=False))
    stop = set(lists[lists.list == "stop_snowball"]["word"])
    expected = {}
    for rid, text in r.itertuples(index=False):
        if text is None:
            continue
        t = regex.sub(r"^\s+|\s+$", "", text.lower())
        t = regex.sub(r"\p{Nd}", "", t)
        t = regex.sub(r"<[^>]*>", "", t)
        for word, base in contractions:
            t = regex.sub(r"(?<!\p{L})" + regex.escape(word) + r"(?!\p{L})", base, t)
        t = regex.sub(r"[\p{P}\p{S}]", "", t)
        for pos, tok in enumerate(regex.findall(r"[\p{L}\p{M}\p{Nd}]+", t), start=1):
            tok = lemma.get(tok, tok)
            if tok not in stop:
                expected[(rid, pos)] = tok
    got = {(row.review_id, row.pos): row.token for row in R.heavy_clean_tokens(spark, sf).collect()}
    assert got == expected


def test_cleaning_sensitivity_brute_force(spark, sf):
    import collections
    import regex
    heavy = collections.Counter(r.token for r in R.heavy_clean_tokens(spark, sf).collect())
    light = collections.Counter()
    for rid, text in R.reviews(spark, sf).select("review_id", "text").toPandas().itertuples(index=False):
        if text is None:
            continue
        t = regex.sub(r"<[^>]*>", "", regex.sub(r"\p{Nd}", "", regex.sub(r"^\s+|\s+$", "", text.lower())))
        light.update(regex.findall(r"[\p{L}\p{M}\p{Nd}]+(?:'[\p{L}\p{M}\p{Nd}]+)*", t))

    def top(counter):
        return {w: (n, 1 + sum(1 for m in counter.values() if m > n)) for w, n in counter.items()
                if 1 + sum(1 for m in counter.values() if m > n) <= 25}
    h, li = top(heavy), top(light)
    expected = {w: (h.get(w, (None, None)) + li.get(w, (None, None))) for w in set(h) | set(li)}
    got = {r.word: (r.heavy_n, r.heavy_rank, r.light_n, r.light_rank) for r in R.cleaning_sensitivity(spark, sf).collect()}
    assert got == expected


def test_cleaned_bigrams_brute_force(spark, sf):
    import collections
    import regex
    lists = R.read_table(spark, sf, "word_lists").toPandas()
    lemma = dict(lists[lists.list == "lemma"][["word", "base"]].itertuples(index=False))
    stop = set(lists[lists.list == "stop_snowball"]["word"])
    expected = collections.Counter()
    for rid, text in R.reviews(spark, sf).select("review_id", "text").toPandas().itertuples(index=False):
        if text is None:
            continue
        t = regex.sub(r"<[^>]*>", "", regex.sub(r"\p{Nd}", "", regex.sub(r"^\s+|\s+$", "", text.lower())))
        words = regex.findall(r"[\p{L}\p{M}\p{Nd}]+(?:'[\p{L}\p{M}\p{Nd}]+)*", t)
        for a, b in zip(words, words[1:]):
            if a not in stop and b not in stop:
                expected[(lemma.get(a, a), lemma.get(b, b))] += 1
    got = {(r.word1, r.word2): r.n for r in R.bigram_frequencies(spark, sf).collect()}
    assert got == dict(expected)


def test_ids_and_sample_laws(spark, sf):
    reviews = R.reviews(spark, sf).toPandas()
    ids = R.pseudonymize_review_ids(spark, sf).toPandas().merge(reviews[["review_id", "product_id", "user_id"]])
    assert sorted(ids.product_num.unique()) == list(range(1, reviews.product_id.nunique() + 1))
    assert ids.groupby("product_id").product_num.nunique().max() == 1
    assert ids.groupby("product_num").product_id.nunique().max() == 1
    assert ids[ids.user_id == "NULL"].user_num.isna().all()
    s1 = sorted(r.review_id for r in R.review_sample(spark, sf, n=500).collect())
    s2 = sorted(r.review_id for r in R.review_sample(spark, sf, n=500).collect())
    assert s1 == s2 and len(set(s1)) == 500


def test_top_terms_by_class_brute_force(spark, sf):
    import collections
    reviews = R.reviews(spark, sf).select("review_id", "score").toPandas()
    cls = {rid: ("low" if s.strip() in ("1.0", "2.0") else "high" if s.strip() == "5.0" else None)
           for rid, s in reviews.itertuples(index=False)}
    counts = collections.defaultdict(collections.Counter)
    for r in R.heavy_clean_tokens(spark, sf).collect():
        if cls.get(r.review_id):
            counts[cls[r.review_id]][r.token] += 1
    expected = {}
    for c, counter in counts.items():
        for tok, n in counter.items():
            rank = 1 + sum(1 for m in counter.values() if m > n)
            if rank <= 25:
                expected[(c, tok)] = (n, rank)
    got = {(r["class"], r.token): (r.n, r["rank"]) for r in R.top_terms_by_score_class(spark, sf).collect()}
    assert got == expected


def test_keyness_by_hand(spark):
    words = [("low", "a")] * 10 + [("low", "b")] * 90 + [("high", "a")] * 10 + [("high", "c")] * 290
    frame = spark.createDataFrame(words, "class string, token string")
    got = {r.token: r for r in R.keyness_frame(frame).collect()}
    assert tuple(got["a"]) == ("a", 10, 10, 5.7536)
    assert (got["b"].low_n, got["b"].high_n, got["c"].low_n) == (90, 0, 0)
    swapped = R.keyness_frame(frame.replace({"low": "high", "high": "low"}, subset="class")).collect()
    assert {r.token: -r.keyness for r in swapped} == {t: r.keyness for t, r in got.items()}


def test_keyness_on_tables(spark, sf):
    top = R.top_terms_by_score_class(spark, sf).collect()
    counts = {r.token: {"low": r.low_n, "high": r.high_n} for r in R.distinctive_terms_by_score(spark, sf).collect()}
    assert all(counts[r.token][r["class"]] == r.n for r in top)


def test_product_sentiment(spark, sf):
    reviews = spark.createDataFrame([(1, "p"), (2, "p"), (3, "p"), (4, "a"), (5, None), (6, "b"), (7, "b"), (8, "b")], "review_id long, product_id string")
    scores = spark.createDataFrame([(1, 3.0), (2, -1.0), (5, 2.0)], "review_id long, sentiment double")
    got = {tuple(r) for r in R.product_sentiment_frame(reviews, scores).collect()}
    assert got == {("p", 3, 2, 1.0, False), ("a", 1, 0, None, False), (None, 1, 1, 2.0, False), ("b", 3, 0, None, True)}
    products = R.product_sentiment(spark, sf).toPandas()
    assert products.reviews.sum() == R.reviews(spark, sf).count() and products.hot.sum() == 1
    assert products.scored.sum() == R.afinn_document_sentiment(spark, sf).count()
