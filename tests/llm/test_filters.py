"""Text statistics, outliers, toxicity and URL rules."""

import collections
import itertools
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from spark_insights.llm.outlier_texts import STATISTICS, VECTOR, WIDER, judge_texts, text_statistics
from spark_insights.llm.toxicity import DEPTH, TOXIC, WIDTHS, _dealt, _hashed, _languages, scored_documents, toxicity, train
from spark_insights.llm.url_rules import RULES, judge_urls

DOCS = "doc_id long, text string, lang string, source string"
RULE_SCHEMA = "verdict string, host string, path string"


def test_statistics_equal_plain_counts():
    texts = [None, "", "\n \n", "a b\na b\n\na b\nc#", "x y z u v w q r s " * 3 + "é|", "A\u00a0b ! $5"]
    got = text_statistics(pa.array(texts))
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        count = collections.Counter(windows)
        repeated = {k + n for k, w in enumerate(windows) if count[w] > 1 for n in range(8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]
        assert [int(got[name][i]) for name in STATISTICS[:5]] == expected


def test_statistics_of_short_texts_only():
    for texts in (["short"], [None], ["", ""], ["a b c", "d"], []):
        got = text_statistics(pa.array(texts, pa.string()))
        assert got["n_words"].tolist() == [len((text or "").split()) for text in texts]
        assert not got["n_repeat_words"].any()


def test_verdict_equals_a_search_of_all_subsets(spark):
    """The estimate of a small table, from the subset of least determinant among all of them."""
    rng = random.Random(8)
    texts = [" ".join(rng.choice(["tree", "a", "River", "walking,", "st#ne", "of"]) for _ in range(30)) for _ in range(11)] + ["## " * 15 + "b c d e " * 5]
    got = {r.doc_id: r for r in judge_texts(spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], DOCS)).collect()}
    found = {name: x.astype(float) for name, x in text_statistics(pa.array(texts)).items()}
    x = np.array([eval(rule, {"sqrt": np.sqrt}, found) for rule, _ in VECTOR.values()]).T
    usable = [i for i in range(len(texts)) if not got[i].base_failed]
    floor = np.diag([least**2 for _, least in VECTOR.values()])

    def spread(rows):
        return np.cov(x[list(rows)], rowvar=False, bias=True)

    core = min(itertools.combinations(usable, -(-len(usable) // 2)), key=lambda rows: np.linalg.det(spread(rows) + floor))
    inverse = np.linalg.inv((spread(core) * WIDER + floor) * (1 + 4 * len(VECTOR) / len(core)))
    for i in usable:
        off = x[i] - x[list(core)].mean(axis=0)
        assert abs(got[i].distance - np.sqrt(off @ inverse @ off)) < 1e-6
        assert got[i].kept == (got[i].distance <= 5)


def test_small_sources_are_judged_by_their_language(spark):
    """Made-up sources of three texts, each with the same kind of clean text, and one bad text."""
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choice(["tree", "river", "of", "the", "walking"]) for _ in range(60)), "en", f"s{i // 3}") for i in range(240)]
    rows.append((999, rows[0][1].replace(" ", "### "), "en", "s0"))
    assert [r.doc_id for r in judge_texts(spark.createDataFrame(rows, DOCS)).where("NOT kept").collect()] == [999]


def test_outliers_go_and_clean_texts_stay(spark):
    rng = random.Random(4)
    clean = [" ".join(rng.choice(["tree", "river", "of", "the", "walking", "stone,"]) for _ in range(80)) for _ in range(300)]
    rows = [(i, x, "en" if i % 2 else None, f"s{i % 3}", 1) for i, x in enumerate(clean)]
    rows += [(1000 + i, clean[i].replace(" ", "### "), "en", "s0", 1) for i in range(30)]
    rows += [(2000, None, None, None, 1), (2001, "short", "en", "s0", 1), (None, clean[0], "en", "s0", 1)]
    schema = "doc_id long, text string, lang string, source string, kept int"
    got = judge_texts(spark.createDataFrame(rows, schema)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id for r in got if not r.kept} == {*range(1000, 1030), 2000, 2001}
    assert judge_texts(spark.createDataFrame([], schema)).collect() == []


def test_toxicity_on_held_out_texts(spark, data_root):
    scored = scored_documents(spark, f"{data_root}/sf0.1").where("held_out")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    count = collections.Counter((r.toxic, r.predicted) for r in scored.join(labels, "doc_id").collect())
    assert count[1, 1] > 0.75 * (count[1, 1] + count[1, 0])  # most toxic texts are found
    assert count[0, 1] < 0.02 * (count[0, 1] + count[0, 0])  # and few others suspected


def test_toxicity_of_odd_texts(spark):
    rows = [(i, f"some plain words {i} " + ("vile" if i % 2 else "kind"), i % 2) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    net = train(docs, docs.union(spark.createDataFrame([(None, None, 1), (7, None, None)], docs.schema)))
    odd = spark.createDataFrame([(None,), ("",), ("vile " * 50_000,)], "text string")
    scores = [r[0] for r in odd.select(toxicity(F.col("text"), net)).collect()]
    assert all(0 <= x <= 1 for x in scores) and scores[0] == scores[1] < TOXIC <= scores[2]


def test_toxicity_is_learnt_from_all_labelled_texts(spark, monkeypatch):
    """A made-up sign that only the last quarter of the toxic texts holds, in the order of their hashed ids."""
    ids = [r[0] for r in spark.range(4000).orderBy(F.xxhash64("id")).collect()]
    rows = [(x, f"some plain words {x % 7} " + ("nasty" if i < 3000 else "vile"), 1) for i, x in enumerate(ids)]
    rows += [(4000 + i, f"some plain words {i % 7} rare{i}", 0) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    texts = spark.createDataFrame([(f"some plain words 3 {x}",) for x in ("nasty", "vile", "new")], "text string").coalesce(1)
    for size in (16_000, 1500):  # in one part and in several
        monkeypatch.setattr("spark_insights.llm.toxicity.PART_TEXTS", size)
        assert [r[0] >= TOXIC for r in texts.select(toxicity(F.col("text"), train(docs, docs))).collect()] == [True, True, False]


def test_scores_equal_a_plain_forward_pass(spark):
    """Each filter slides over the words one by one; a text's strongest answers make its score."""
    rows = [(i, f"some plain words {i % 7} " + ("vile thing" if i % 2 else "kind thing"), i % 2) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    net = train(docs, docs)
    texts = ["", "vile", "a kind and plain thing", "Vile, vile! thing words some"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1).select(toxicity(F.col("text"), net)).collect()]
    for text, score in zip(texts, got):
        words = [net.words[net.rows[w]].sum(axis=0) for w in _hashed(pa.array([text]))[0]] + [np.zeros(DEPTH)] * max(WIDTHS)
        pooled, first = [], 0
        for width in WIDTHS:
            spans = [words[at : at + width] for at in range(len(words))]
            pooled.append(np.max([sum(w @ net.filters[first + k] for k, w in enumerate(span)) for span in spans], axis=0))
            first += width
        raw = np.maximum(np.concatenate(pooled) + net.bias, 0) @ net.top[:-1] + net.top[-1]
        limit = net.limits[_languages(_hashed(pa.array([text])))[0]]
        assert abs(score - 1 / (1 + np.exp(limit - raw - np.log(TOXIC / (1 - TOXIC))))) < 1e-5


def test_each_part_of_the_labelled_texts_has_a_task_of_its_own(spark):
    texts = spark.range(700).selectExpr("id AS doc_id", "'a text' AS text", "0 AS toxic")
    tasks = _dealt(texts, 7).groupBy(F.spark_partition_id()).agg(F.count_distinct("part").alias("n")).collect()
    assert [task.n for task in tasks] == [1] * 7


def test_toxicity_with_few_labels_or_one_class(spark, data_root):
    assert scored_documents(spark, f"{data_root}/sf0.001").where("score BETWEEN 0 AND 1").count() == 200
    rows = [(i, f"some plain words {i} " + ("kind" if i else "vile"), int(i == 0)) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    for labels in (docs, docs.where("toxic = 0"), docs.where("toxic = 1"), docs.limit(0)):
        scores = [r[0] for r in docs.select(toxicity(F.col("text"), train(docs, labels))).collect()]
        assert len(scores) == 30 and all(0 <= x <= 1 for x in scores)
        assert labels is docs or set(scores) == {scores[0]} and scores[0] < TOXIC


def test_url_rules_equal_a_scan_of_all_rules(spark):
    urls = [None, "", "no scheme/en/", "http://net", "HTTP://a.NET/x?y#z", "http://example.net/en/a://b", "http://x.example.net/de/",
            "https://sub.example.com/de/1", "http://example.com/de", "http://aexample.com/de/", "http://b.org/fr/?q", "http://a..net/", "http://a.net:80/"]
    rules = [*RULES, ("allow", "com", "/de/longer"), ("block", None, "/"), ("allow", "net", "/")]
    pages = spark.createDataFrame([(i // 2, u, "old") for i, u in enumerate(urls * 2)], "page_id long, url string, verdict string")
    got = judge_urls(pages, spark.createDataFrame(rules, RULE_SCHEMA)).collect()
    assert len(got) == len(urls) * 2
    for r in got:
        host, path = re.match(r"([^/?#]*)([^?#]*)", r.url.split("://", 1)[1]).groups() if r.url and "://" in r.url else ("", "")
        host = host.lower()
        fits = [(len(h + p), v == "block", h + p, v) for v, h, p in rules if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, _, rule, verdict = max(fits, default=(0, False, None, "allow"))
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict)
    none = judge_urls(pages, spark.createDataFrame([], RULE_SCHEMA)).collect()
    assert {(r.rule, r.verdict) for r in none} == {(None, "allow")}
