import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from spark_insights.plans import segments as S


def test_spend_shares_and_z(spark):
    cols = ", ".join(f"purch_{c} double" for c in S.SPEND_CATEGORIES)
    base = [0.0] * 13
    rows = [(1, "A", *([1.0] + base[1:])), (2, "A", *([1.0, 2.0] + base[2:])), (3, "B", *base),
            (4, "C", *([float("nan"), 4.0] + base[2:]))]
    grocery = spark.createDataFrame(rows, f"x long, cust_id string, {cols}")
    shares = {(r.cust_id, r.category): r for r in S.shares_frame(grocery).collect()}
    assert shares[("A", "beef")].spend == 2.0 and shares[("A", "beef")].total_spend == 4.0
    assert shares[("A", "chicken")].share == 0.5
    assert shares[("B", "beef")].share is None
    assert shares[("C", "beef")].spend == 0.0 and shares[("C", "chicken")].share == 1.0
    z = S.zscores_frame(S.shares_frame(grocery))
    assert z.where("cust_id = 'B'").count() == 0
    assert z.where("category = 'veg'").agg(F.count("z")).first()[0] == 0


def test_customer_versions_levels(spark):
    visits = spark.createDataFrame(
        [(1, "c1", "b", "F", "30-39", "HS", "Upper-Mid", "urban", 1.0, 1.0, 2.0, 3.0, float("nan"), 1, 2, "store1"),
         (2, "c1", "b", "F", "30-39", "HS", "Upper-Mid", "urban", 1.5, 1.0, 2.0, 3.0, float("nan"), 1, 2, "store2"),
         (3, "c2", "b", "M", "70-79", "hs", "high", "rural", 1.0, 1.0, 2.0, 3.0, 4.0, None, 2, None)],
        "x long, cust_id string, brand string, gender string, age_bins string, educ string, income_level string, "
        "density_cat string, week double, store1_dist double, store2_dist double, store1_rtg double, store2_rtg double, "
        "kids long, visits long, store_choice string")
    v = {r.cust_id: r for r in S.versions_frame(visits).collect()}
    assert len(v) == 2
    assert (v["c1"].income_level, v["c1"].income_rank, v["c1"].age_rank, v["c1"].educ_rank) == (None, None, 2, 3)
    assert (v["c2"].age_bins, v["c2"].educ, v["c2"].income_rank) == (None, None, 4)


def test_segmentation_on_tables(spark, sf):
    labels = S.kmeans_segments(spark, sf, starts=3)
    sizes = [r["count"] for r in labels.groupBy("cluster").count().orderBy("cluster").collect()]
    assert len(sizes) == 7 and sizes == sorted(sizes, reverse=True)
    points = S.clustering_points(spark, sf)
    arr = points.select("cust_id", vector_to_array("features").alias("v")).join(labels, "cust_id").toPandas()
    X = np.stack(arr["v"].values)
    means = {c: X[arr["cluster"].values == c].mean(axis=0) for c in range(1, 8)}
    for x, c in zip(X, arr["cluster"].values):
        d = {k: ((x - m) ** 2).sum() for k, m in means.items()}
        assert d[c] <= min(d.values()) + 1e-9
    profiles = S.profiles_frame(labels, S.shares_frame(__import__("spark_insights").sources.read_table(spark, sf, "grocery_spend")))
    sums = profiles.groupBy("cluster").agg(F.sum("mean_share").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-9 for r in sums)


def test_heatmap_law(spark, sf):
    labels = S.kmeans_segments(spark, sf, starts=2)
    shares = S.shares_frame(__import__("spark_insights").sources.read_table(spark, sf, "grocery_spend"))
    heat = S.heatmap_frame(S.profiles_frame(labels, shares)).toPandas()
    for _, g in heat.dropna().groupby("category"):
        assert abs(g.value.mean()) < 1e-9 and abs(g.value.std(ddof=1) - 1) < 1e-9


def test_spend_by_gender_brute_force(spark, sf):
    versions = S.customer_versions(spark, sf).toPandas()
    totals = S.shares_frame(__import__("spark_insights").sources.read_table(spark, sf, "grocery_spend")).select(
        "cust_id", "total_spend").distinct().toPandas()
    j = versions.merge(totals, on="cust_id")
    got = {r.level: r for r in S.spend_by_demographic(spark, sf, by="gender").collect()}
    for level, g in j.groupby(j.gender.fillna("<null>")):
        key = None if level == "<null>" else level
        v = g.total_spend.to_numpy()
        q1, med, q3 = np.quantile(v, [0.25, 0.5, 0.75])
        lo = v[v >= q1 - 1.5 * (q3 - q1)].min()
        hi = v[v <= q3 + 1.5 * (q3 - q1)].max()
        r = got[key]
        assert r.customers == len(v) and r.mean == pytest.approx(v.mean())
        assert (r.q1, r.median, r.q3) == pytest.approx((q1, med, q3))
        assert (r.lower, r.upper) == pytest.approx((min(lo, q1), max(hi, q3)))


def test_elbow_and_segmentation_laws_on_tables(spark, sf, tmp_path):
    curve = {r.k: r.wss for r in S.kmeans_elbow_curve(spark, sf, k_max=6).collect()}
    points = S.clustering_points(spark, sf)
    X = np.stack(points.select(vector_to_array("features").alias("v")).toPandas()["v"].values)
    assert curve[1] == pytest.approx(((X - X.mean(axis=0)) ** 2).sum())
    assert all(0 <= w <= curve[1] + 1e-9 for w in curve.values())
    summary = S.customer_segmentation(spark, sf, starts=3, output_dir=str(tmp_path / "seg")).orderBy("cluster").collect()
    sizes = [r.customers for r in summary]
    assert sum(sizes) == len(X) and sizes == sorted(sizes, reverse=True)
    assert all(r.top_category in S.SPEND_CATEGORIES for r in summary)


def test_store_dashboard_report(spark, sf, tmp_path):
    out = tmp_path / "report"
    mix = S.store_dashboard_report(spark, sf, str(out), k=3, starts=2).toPandas()
    visits = S.read_table(spark, sf, "store_visits").toPandas()
    weeks = visits.groupby("week").size()
    for (week, _), rows in mix.groupby(["week", "variable"]):
        assert rows.visits.sum() == weeks[week] and rows.share.sum() == pytest.approx(1)
    written = {p.name for p in out.iterdir()}
    assert len(written) == 14 and all(spark.read.parquet(str(out / name)).count() for name in written)
    assert spark.read.parquet(str(out / "segment_profiles")).select("cluster").distinct().count() == 3


def test_topics_of_two_cleanings(spark, sf):
    from spark_insights.plans import reviews as R
    got = R.topic_cleaning_sensitivity(spark, sf, k=3, top=15, max_iter=2).toPandas()
    stop = {r.word for r in R.word_list(spark, sf, "stop_snowball").collect()}
    assert len(got) == 2 * 3 * 15 and not stop & set(got[got.cleaning == "heavy"].term) and stop & set(got[got.cleaning == "light"].term)
    for _, rows in got.sort_values("rank").groupby(["cleaning", "topic"]):
        assert rows["rank"].tolist() == [*range(1, 16)] and rows.term.is_unique
        assert rows.beta.is_monotonic_decreasing and rows.beta.sum() <= 1
