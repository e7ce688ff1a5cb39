import datetime as dt

from pyspark.sql import functions as F

from spark_insights.functions import format_value, remove_literals
from spark_insights.functions.strings import before_delimiter, extract_pattern
from spark_insights.operators import joins as J
from spark_insights.operators import ordering as O
from spark_insights.operators import reshape as R
from spark_insights.operators import windows as W


def test_joins_null_keys_and_flags(spark):
    left = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "id int, k string")
    right = spark.createDataFrame([("a", 10), (None, 20), ("a", 10)], "k string, v int")
    plain = sorted((r.id, r.v) for r in J.left_join(left, right.distinct(), "k").collect())
    assert plain == [(1, 10), (2, None), (3, None)]
    nullsafe = sorted((r.id, r.v) for r in J.left_join(left, right.distinct(), "k", match_nulls=True).collect())
    assert nullsafe == [(1, 10), (2, 20), (3, None)]
    flagged = sorted((r.id, r.hit) for r in J.flag_matches(left, F.col("k"), right.select("k"), "hit").collect())
    assert flagged == [(1, 1), (2, 0), (3, 0)]
    assert sorted(r.id for r in J.anti_join(left, right, "k").collect()) == [2, 3]
    marked = {r.id: r._merge for r in J.match_indicator(left, right.distinct().select("k"), "k").collect()}
    assert marked == {1: "both", 2: "left_only", 3: "left_only"}
    assert J.bounded_broadcast(right, max_rows=10, max_bytes=0).count() == 3


def test_reshape_round_trip(spark):
    wide = spark.createDataFrame([("x", 1.0, None), ("y", 3.0, 4.0)], "id string, purch_a double, purch_b double")
    long = R.to_long(wide, ["id"], ["purch_a", "purch_b"], "cat", "val", strip_prefix="purch_")
    assert long.count() == 4 and long.where(F.col("val").isNull()).count() == 1
    back = R.to_wide(long, ["id"], "cat", "val", values=["a", "b"], fill=0.0).orderBy("id").collect()
    assert [(r.id, r.a, r.b) for r in back] == [("x", 1.0, 0.0), ("y", 3.0, 4.0)]
    parts = R.split_to_columns(spark.createDataFrame([("a-b",), ("c",)], "s string"), "s", ["p1", "p2"], "-").collect()
    assert [(r.p1, r.p2) for r in parts] == [("a", "b"), ("c", None)]
    rows = R.split_to_rows(spark.createDataFrame([(1, "a b")], "id int, s string"), "s", " ").collect()
    assert [(r.pos, r.s) for r in rows] == [(1, "a"), (2, "b")]


def test_windows(spark):
    df = spark.createDataFrame([("t", 2011, 10), ("t", 2013, 30), ("t", 2012, 20), ("u", 2011, 5)],
                               "team string, season int, pts int")
    lag = {(r.team, r.season): r.lag_pts for r in W.with_lag(df, "pts", ["team"], ["season"]).collect()}
    assert lag == {("t", 2011): None, ("t", 2012): 10, ("t", 2013): 20, ("u", 2011): None}
    st = {r.season: (r.lower, r.upper) for r in W.stack_bounds(df.where("team = 't'"), ["team"], ["season"], "pts").collect()}
    assert st == {2011: (0, 10), 2012: (10, 30), 2013: (30, 60)}
    share = {r.team: r.share for r in W.share_within(df, [], "team").collect()}
    assert share == {"t": 0.75, "u": 0.25}
    top = W.top_n_per_group(spark.createDataFrame([(5,), (4,), (4,), (1,)], "v int"), [], [F.desc("v")], 2)
    assert sorted(r.v for r in top.collect()) == [4, 4, 5]


def test_ranks(spark):
    df = spark.createDataFrame([("a", 5), ("b", 4), ("c", 4), ("d", 1)], "k string, n long")
    ranks = {r.k: r["rank"] for r in O.competition_rank(df, "n").collect()}
    assert ranks == {"a": 1, "b": 2, "c": 2, "d": 4}
    ties = O.top_k_with_ties(df, "n", 2)
    assert sorted(r.k for r in ties.collect()) == ["a", "b", "c"]
    cons = {r.k: r["rank"] for r in O.rank_rows(df, [F.desc("n"), F.col("k")], consecutive=True).collect()}
    assert cons == {"a": 1, "b": 2, "c": 3, "d": 4}


def test_string_helpers(spark):
    df = spark.createDataFrame([("Foo Ladies", "Area, XX MSA", 1234567.891)], "t string, a string, v double")
    r = df.select(remove_literals("t", ["Women", "Ladies", "Belles"]).alias("t"), before_delimiter("a", ",").alias("a"),
                  extract_pattern("a", "[0-9]+").alias("e"), format_value("v", "money").alias("m"),
                  format_value(F.lit(0.1234), "pct").alias("p")).first()
    assert (r.t, r.a, r.e, r.m, r.p) == ("Foo", "Area", None, "$1,234,568", "12.3%")


def test_summary_table_and_shares(spark):
    from spark_insights.operators.aggregates import composition_shares, summary_table
    df = spark.createDataFrame([("a", 1.005), ("a", 412.345), ("b", 2.0)], "g string, x double")
    out = {r.g: r for r in summary_table(df, "x", ["g"]).collect()}
    assert out["b"].range == "[2.00-2.00]" and out["b"].sd is None
    wide = spark.createDataFrame([("c1", 1.0, 3.0), ("c1", float("nan"), 0.0), ("c2", 0.0, 0.0)],
                                 "id string, p_a double, p_b double")
    shares = {(r.id, r.category): (r.value, r.total, r.share)
              for r in composition_shares(wide, "id", ["p_a", "p_b"], prefix="p_").collect()}
    assert shares[("c1", "a")] == (1.0, 4.0, 0.25) and shares[("c2", "b")] == (0.0, 0.0, None)


def test_ngrams(spark):
    from spark_insights.operators.text import ngrams
    words = spark.createDataFrame([(1, ["a", "b", "c"]), (2, ["x"]), (3, [])], "id int, words array<string>")
    tri = [(r.id, r.pos, r.ngram) for r in ngrams(words, "id", 3).orderBy("id", "pos").collect()]
    assert tri == [(1, 1, "a b c")]
    bi = [(r.id, r.ngram) for r in ngrams(words, "id", 2).orderBy("id", "pos").collect()]
    assert bi == [(1, "a b"), (1, "b c")]
    uni = ngrams(words, "id", 1).count()
    assert uni == 4


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
