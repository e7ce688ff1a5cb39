import math

import numpy as np
import pytest

from spark_insights.operators import quantiles as Q
from spark_insights.operators.charts import density, nrd0_bandwidth, width_histogram
from spark_insights.operators.stats import correlation_test, loess_trend, repeated_measures_corr, t_test_columns


def test_describe_golden(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    r = Q.describe(df, "x").collect()[0]
    assert r.n == 4 and r.mean == 4.0 and r.median == 2.5 and r.trimmed == 4.0
    assert r.sd == pytest.approx(4.082483, abs=1e-6)
    assert r.mad == pytest.approx(1.4826, abs=1e-9)
    assert r.skew == pytest.approx(0.661362, abs=1e-6)
    assert r.kurtosis == pytest.approx(-1.7454, abs=1e-4)
    assert r.se == pytest.approx(2.041241, abs=1e-6)


def test_box_golden(spark):
    df = spark.createDataFrame([(1.0, "a"), (2.0, "a"), (3.0, "a"), (10.0, "a"), (5.0, None)], "x double, g string")
    rows = {r.g: r for r in Q.box_stats(df, "x", ["g"]).collect()}
    a = rows["a"]
    assert (a.q1, a.median, a.q3, a.lower, a.upper, a.outliers) == (1.75, 2.5, 4.75, 1.0, 4.75, 1)
    assert rows[None].n == 1
    out = Q.box_outliers(df, "x", ["g"]).collect()
    assert [r.x for r in out] == [10.0]


@pytest.mark.parametrize("direct", [True, False])
def test_order_statistics_match_numpy(spark, monkeypatch, direct):
    monkeypatch.setattr(Q, "DIRECT_MAX_ROWS", 10**9 if direct else 0)
    rng = np.random.default_rng(7)
    vals = np.round(rng.lognormal(3, 1, 6000), 1)
    groups = np.arange(len(vals)) % 3
    df = spark.createDataFrame([(float(v), int(g)) for v, g in zip(vals, groups)], "x double, g int")
    got = {r.g: r for r in Q.describe(df, "x", ["g"]).collect()}
    for g in range(3):
        v = np.sort(vals[groups == g])
        n, k = len(v), int(0.1 * len(v))
        med = np.median(v)
        assert got[g].median == pytest.approx(med)
        assert got[g].trimmed == pytest.approx(v[k:n - k].mean())
        assert got[g].mad == pytest.approx(1.4826 * np.median(np.abs(v - med)))
    q = {r.g: r for r in Q.quantiles(df, "x", ["g"], [0.25, 0.75], ["q1", "q3"]).collect()}
    for g in range(3):
        v = vals[groups == g]
        assert q[g].q1 == pytest.approx(np.quantile(v, 0.25))
        assert q[g].q3 == pytest.approx(np.quantile(v, 0.75))


def test_bandwidth_golden(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    out = density(df, "x", points=16).collect()
    assert out[0].bw == pytest.approx(1.527028, abs=1e-6)
    # the density integrates to about 1 over the extended grid
    xs = sorted((r.x, r.density) for r in density(df, "x", points=512).collect())
    area = sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(xs, xs[1:]))
    assert area == pytest.approx(1.0, abs=0.01)


def test_density_brute_force(spark):
    vals = [0.5, 1.5, 1.5, 4.0, 7.25]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    rows = density(df, "x", points=8, own_range=True).orderBy("point").collect()
    bw = rows[0].bw
    for r in rows:
        expect = sum(math.exp(-((r.x - v) / bw) ** 2 / 2) for v in vals) / (len(vals) * bw * math.sqrt(2 * math.pi))
        assert r.density == pytest.approx(expect)
    assert rows[0].x == 0.5 and rows[-1].x == 7.25


def test_correlation_p_value(spark):
    df = spark.createDataFrame([(2.228139, 10.0)], "t double, d double")
    from pyspark.sql import functions as F
    from spark_insights.operators.stats import regularized_beta
    p = df.select(regularized_beta(F.col("d") / (F.col("d") + F.col("t") ** 2), F.col("d") / 2, F.lit(0.5))).first()[0]
    assert p == pytest.approx(0.05, abs=1e-6)


def test_pooled_and_within_subject(spark):
    rows = [("A", 1.0, 10.0), ("A", 2.0, 12.0), ("A", 3.0, 11.0), ("B", 4.0, 1.0), ("B", 5.0, 2.0), ("B", 6.0, 4.0)]
    df = spark.createDataFrame(rows, "s string, x double, y double")
    pooled = correlation_test(df, "x", "y").collect()[0]
    assert pooled.r == pytest.approx(-0.765893, abs=1e-6) and pooled.df == 4
    within = repeated_measures_corr(df, "s", "x", "y").collect()[0]
    assert within.r == pytest.approx(0.774597, abs=1e-6) and within.df == 3
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 4.0)], "x double, y double")
    assert correlation_test(const, "x", "y").collect()[0].r is None


def _loess_reference(x, y, g, span=0.75):
    n = len(x)
    q = max(1, int(math.floor(span * n)))
    d = np.abs(x - g)
    h = np.sort(d)[q - 1]
    if h == 0:
        h = d[d > 0].min()
    w = np.where(d < h, (1 - (d / h) ** 3) ** 3, 0.0)
    keep = w > 0
    if len(np.unique(x[keep])) < 3:
        return None
    X = np.vstack([np.ones(keep.sum()), x[keep] - g, (x[keep] - g) ** 2]).T
    W = np.diag(w[keep])
    beta = np.linalg.solve(X.T @ W @ X, X.T @ W @ y[keep])
    return beta[0]


def test_loess_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 40, 300).astype(float)
    y = np.sin(x / 6) * 10 + rng.normal(0, 1, 300)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    out = loess_trend(df, "x", "y", points=12).orderBy("point").collect()
    assert len(out) == 12 and out[0].x == x.min() and out[-1].x == pytest.approx(x.max())
    for r in out:
        assert r.fit == pytest.approx(_loess_reference(x, y, r.x), rel=1e-6, abs=1e-6)


def test_loess_band_brute_force(spark):
    rng = np.random.default_rng(8)
    x = rng.integers(0, 30, 200).astype(float)
    y = x * x / 50 + rng.normal(0, 1 + x / 10, 200)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    for r in loess_trend(df, "x", "y", points=9, span=0.6, band=True).collect():
        distance = np.abs(x - r.x)
        w = np.clip(1 - (distance / np.sort(distance)[int(0.6 * 200) - 1]) ** 3, 0, None) ** 3
        X = np.column_stack([np.ones(200), x - r.x, (x - r.x) ** 2])
        A = np.linalg.inv((X.T * w) @ X)
        rows = A @ (X.T * w)  # how each point enters the coefficients
        beta = rows @ y
        variance = (w * (y - X @ beta) ** 2).sum() / (w.sum() - np.trace(A @ ((X.T * w * w) @ X)))
        half = 1.959964 * np.sqrt(variance * (rows[0] ** 2).sum())
        assert (r.fit, r.low, r.high) == pytest.approx((beta[0], beta[0] - half, beta[0] + half), rel=1e-6)
    exact = loess_trend(df.limit(3), "x", "y", points=2, band=True).collect()
    assert all(r.low is None for r in exact)


def test_density_of_many_values_and_far_outliers(spark):
    rng = np.random.default_rng(5)
    v = np.concatenate([rng.normal(0, 1, 3000), [40.0, 1e6]])
    frame = spark.createDataFrame([(float(a), "g") for a in v] + [(2.0, None)] * 3 + [(1.0, "one")], "x double, k string")
    got = density(frame, "x", ["k"], points=200_001).where("k = 'g' AND x BETWEEN -4 AND 45").toPandas()
    direct = np.exp(-((got.x.to_numpy()[:, None] - v[None]) / got.bw[0]) ** 2 / 2).sum(axis=1) / (len(v) * got.bw[0] * np.sqrt(2 * np.pi))
    assert len(got) > 5 and np.abs(got.density - direct).max() < 1e-9
    fine = density(frame.where("x < 50"), "x", ["k"])
    rows = fine.where("k = 'g'").toPandas()
    v = v[v < 50]
    direct = np.exp(-((rows.x.to_numpy()[:, None] - v[None]) / rows.bw[0]) ** 2 / 2).sum(axis=1) / (len(v) * rows.bw[0] * np.sqrt(2 * np.pi))
    assert len(rows) == 512 and np.abs(rows.density - direct).max() < 1e-12
    assert fine.where("k = 'one'").count() == 0 and fine.where("k IS NULL").count() == 512


def test_width_histogram_keeps_empty_bins(spark):
    df = spark.createDataFrame([(1,), (2,), (12,)], "c long")
    out = width_histogram(df, "c", 5.0).orderBy("lower").collect()
    assert [(r.lower, r.upper, r["count"]) for r in out] == [(0.0, 5.0, 2), (5.0, 10.0, 0), (10.0, 15.0, 1)]


def test_category_density_brute_force(spark, sf):
    from spark_insights.plans import segments
    long = segments.spend_long(segments.read_table(spark, sf, "grocery_spend")).toPandas()
    got = segments.category_spend_density(spark, sf, points=64).toPandas()
    for cat, g in long.groupby("category"):
        v = g.spend.to_numpy()
        m, s = v.mean(), v.std(ddof=1)
        kept = v[(v > m - s) & (v < m + s)]
        rows = got[got.category == cat].sort_values("point")
        if len(kept) < 2:
            assert rows.empty
            continue
        iqr = np.quantile(kept, 0.75) - np.quantile(kept, 0.25)
        lo = min(kept.std(ddof=1), iqr / 1.34)
        base = lo if lo > 0 else (max(kept.std(ddof=1), iqr / 1.34) or 1.0)
        bw = 0.9 * base * len(kept) ** -0.2
        grid = np.linspace(kept.min() - 3 * bw, kept.max() + 3 * bw, 64)
        dens = np.exp(-((grid[:, None] - kept[None, :]) / bw) ** 2 / 2).sum(axis=1) / (len(kept) * bw * np.sqrt(2 * np.pi))
        assert rows.bw.iloc[0] == pytest.approx(bw, rel=1e-9)
        assert np.allclose(rows.x.to_numpy(), grid, rtol=1e-9, atol=1e-9)
        assert np.allclose(rows.density.to_numpy(), dens, rtol=1e-6, atol=1e-12)


def test_sentiment_trend_brute_force(spark, sf):
    from spark_insights.plans import reviews as R
    doc = R.afinn_document_sentiment(spark, sf).join(R.word_counts(spark, sf), "review_id").toPandas()
    x, y = doc.words.to_numpy(float), doc.sentiment.to_numpy(float)
    out = R.sentiment_length_trend(spark, sf, points=10).toPandas().sort_values("point")
    grid = np.linspace(x.min(), x.max(), 10)
    assert np.allclose(out.x.to_numpy(), grid)
    for g, fit in zip(grid, out.fit):
        ref = _loess_reference(x, y, g)
        assert (fit is None or np.isnan(fit)) if ref is None else fit == pytest.approx(ref, rel=1e-6, abs=1e-9)


def test_violin_brute_force(spark, sf):
    from spark_insights.plans import segments
    versions = segments.customer_versions(spark, sf).toPandas()
    got = segments.visits_violin_by_brand(spark, sf, points=32).toPandas()
    for brand, g in versions.groupby("brand"):
        v = g.visits.dropna().to_numpy(float)
        rows = got[got.brand == brand].sort_values("point")
        if len(v) < 2:
            assert rows.empty
            continue
        iqr = np.quantile(v, 0.75) - np.quantile(v, 0.25)
        lo = min(v.std(ddof=1), iqr / 1.34)
        base = lo if lo > 0 else (max(v.std(ddof=1), iqr / 1.34) or 1.0)
        bw = 0.9 * base * len(v) ** -0.2
        grid = np.linspace(v.min(), v.max(), 32) if v.max() > v.min() else np.array([v.min()])
        dens = np.exp(-((grid[:, None] - v[None, :]) / bw) ** 2 / 2).sum(axis=1) / (len(v) * bw * np.sqrt(2 * np.pi))
        assert np.allclose(rows.x.to_numpy(), grid) and np.allclose(rows.density.to_numpy(), dens, rtol=1e-6)
