"""Correlation tests, repeated-measures correlation, LOESS trends and standardisation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_insights.operators.aggregates import attach_scalars
from spark_insights.operators.quantiles import _ns_join

Z_975 = 1.959964


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """The regularised incomplete beta function I_x(a, b), evaluated in the JVM."""
    return F.reflect(F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"),
                     x.cast("double"), a.cast("double"), b.cast("double")).cast("double")


def t_test_columns(r: Column, n: Column, dof: Column, with_ci: bool = True) -> dict[str, Column]:
    """t statistic, two-sided p-value and Fisher-z interval for a correlation ``r``."""
    t = F.when((F.abs(r) < 1) & (dof > 0), r * F.sqrt(dof / (1 - r * r)))
    p = F.when(t.isNotNull(), regularized_beta(dof / (dof + t * t), dof / 2.0, F.lit(0.5)))
    out = {"t": t, "p_value": p}
    if with_ci:
        half = F.lit(Z_975) / F.sqrt(F.when(n > 3, n - 3))
        z = F.when(F.abs(r) < 1, F.atanh(r))
        out["ci_low"] = F.when(n > 3, F.tanh(z - half))
        out["ci_high"] = F.when(n > 3, F.tanh(z + half))
    return out


def pearson(x: Column, y: Column) -> Column:
    """Sample Pearson r; null for a constant column instead of an error."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def correlation_test(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Pearson r on complete pairs with df = n - 2, t, two-sided p and a 95% interval."""
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull() & ~F.isnan(x) & ~F.isnan(y))
    agg = pairs.groupBy(*by).agg(F.count(F.lit(1)).alias("pairs"), pearson(F.col(x), F.col(y)).alias("r"))
    dof = F.col("pairs") - 2
    cols = t_test_columns(F.col("r"), F.col("pairs"), dof)
    return agg.select(*by, "pairs", "r", F.when(dof >= 0, dof).cast("long").alias("df"),
                      *[c.alias(k) for k, c in cols.items()])


def repeated_measures_corr(df: DataFrame, subject: str, x: str, y: str) -> DataFrame:
    """The common within-subject correlation (Bakdash and Marusich, 2017).

    Values are centred on each subject's means; r is the Pearson r of the centred values
    and df = N - subjects - 1.
    """
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    means = pairs.groupBy(subject).agg(F.avg(x).alias("__mx"), F.avg(y).alias("__my"))
    c = pairs.join(means, subject).select(subject, (F.col(x) - F.col("__mx")).alias("__cx"),
                                          (F.col(y) - F.col("__my")).alias("__cy"))
    sxy = F.sum(F.col("__cx") * F.col("__cy"))
    sxx = F.sum(F.col("__cx") * F.col("__cx"))
    syy = F.sum(F.col("__cy") * F.col("__cy"))
    agg = c.agg(F.count(F.lit(1)).alias("pairs"), F.count_distinct(subject).alias("subjects"),
                F.try_divide(sxy, F.sqrt(sxx * syy)).alias("r"))
    dof = F.col("pairs") - F.col("subjects") - 1
    cols = t_test_columns(F.col("r"), F.col("pairs"), dof, with_ci=False)
    return agg.select("pairs", "subjects", "r", F.when(dof >= 0, dof).cast("long").alias("df"),
                      *[v.alias(k) for k, v in cols.items()])


def loess_trend(df: DataFrame, x: str, y: str, points: int = 80, span: float = 0.75,
                band: bool = False) -> DataFrame:
    """Local quadratic regression with tricube weights, evaluated on an equal-step grid.

    At grid value g the bandwidth h is the distance of the ``max(1, floor(span n))``-th
    nearest point (ties counted; the smallest positive distance when that is 0). The fit is
    the constant term of the weighted least-squares quadratic in ``x - g``, null when fewer
    than three distinct x carry positive weight. Points are first collapsed to distinct x
    with counts and sums, so the work per grid point is over distinct x, not over rows.

    ``band`` adds ``low`` and ``high``, a pointwise 95% interval of the fit. Its width comes from the
    squared weights that the fit gives the points, and from the residual variance around the local
    quadratic: the weighted squared residuals over the weight left after fitting (Fan and Gijbels,
    1996). It is null where the fit leaves no weight.
    """
    pts = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    dx = pts.groupBy("x").agg(F.count(F.lit(1)).alias("m"), F.sum("y").alias("sy"), F.sum(F.col("y") * F.col("y")).alias("syy"))
    glob = dx.agg(F.sum("m").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"))
    step = F.when(F.col("hi") > F.col("lo"), (F.col("hi") - F.col("lo")) / (points - 1)).otherwise(0.0)
    grid_vals = attach_scalars(dx, glob).select(
        "x", "m", "sy", "syy", "n", "lo", step.alias("step"), F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    grid_vals = grid_vals.withColumn("g", F.col("lo") + (F.col("point") - 1) * F.col("step")).withColumn(
        "dist", F.abs(F.col("x") - F.col("g")))
    q = F.greatest(F.lit(1), F.floor(F.lit(span) * F.col("n")))
    w_cum = Window.partitionBy("point").orderBy("dist").rowsBetween(Window.unboundedPreceding, 0)
    ranked = grid_vals.withColumn("cum", F.sum("m").over(w_cum))
    h = ranked.where(F.col("cum") >= q).groupBy("point").agg(F.min("dist").alias("h0"))
    minpos = grid_vals.where(F.col("dist") > 0).groupBy("point").agg(F.min("dist").alias("hpos"))
    hh = h.join(minpos, "point", "left").select(
        "point", F.when(F.col("h0") > 0, F.col("h0")).otherwise(F.col("hpos")).alias("h"))
    wts = grid_vals.join(hh, "point").where(F.col("dist") < F.col("h"))
    u = (F.col("x") - F.col("g")) / F.col("h")
    w = F.pow(1 - F.pow(F.col("dist") / F.col("h"), 3), 3)
    wts = wts.withColumn("w", w).where(F.col("w") > 0).withColumn("u", u)
    s = {j: F.sum(F.col("m") * F.col("w") * F.pow(F.col("u"), j)).alias(f"s{j}") for j in range(5)}
    t = {j: F.sum(F.col("sy") * F.col("w") * F.pow(F.col("u"), j)).alias(f"t{j}") for j in range(3)}
    v = {j: F.sum(F.col("m") * F.col("w") * F.col("w") * F.pow(F.col("u"), j)).alias(f"v{j}") for j in range(5)} if band else {}
    yy = [F.sum(F.col("syy") * F.col("w")).alias("yy")] if band else []
    sums = wts.groupBy("point").agg(*s.values(), *t.values(), *v.values(), *yy, F.count(F.lit(1)).alias("nx"))
    S, T, V = ([F.col(f"{name}{j}") for j in range(n)] for name, n in (("s", 5), ("t", 3), ("v", 5)))
    # Adjugate of the matrix of weighted moments; the product with T over the determinant solves the fit.
    adj = [[S[2] * S[4] - S[3] * S[3], S[2] * S[3] - S[1] * S[4], S[1] * S[3] - S[2] * S[2]],
           [S[2] * S[3] - S[1] * S[4], S[0] * S[4] - S[2] * S[2], S[1] * S[2] - S[0] * S[3]],
           [S[1] * S[3] - S[2] * S[2], S[1] * S[2] - S[0] * S[3], S[0] * S[2] - S[1] * S[1]]]
    det = sum(S[j] * adj[0][j] for j in range(3))
    solved = [sum(adj[i][j] * T[j] for j in range(3)) for i in range(3)]
    enough = F.col("nx") >= 3
    columns = {"fit": F.when(enough, F.try_divide(solved[0], det))}
    if band:
        spent = sum(adj[i][j] * V[i + j] for i in range(3) for j in range(3)) / det
        residual = F.greatest(F.col("yy") - sum(solved[j] * T[j] for j in range(3)) / det, F.lit(0.0))
        shares = sum(adj[0][i] * adj[0][j] * V[i + j] for i in range(3) for j in range(3)) / (det * det)
        left = S[0] - spent
        columns["half"] = F.when(enough & (det != 0) & (left > 1e-9 * S[0]), Z_975 * F.sqrt(residual / left * shares))
    all_points = grid_vals.select("point", "g").distinct()
    out = all_points.join(sums.select("point", *[c.alias(name) for name, c in columns.items()]), "point", "left")
    edges = [(F.col("fit") - F.col("half")).alias("low"), (F.col("fit") + F.col("half")).alias("high")] if band else []
    return out.select(F.col("point").cast("int").alias("point"), F.col("g").alias("x"), "fit", *edges)


def standardize(df: DataFrame, value: str, by: Sequence[str], name: str = "z") -> DataFrame:
    """z = (x - mean) / sd within each ``by`` group (sample sd); null when sd is 0 or undefined."""
    stats = df.groupBy(*by).agg(F.avg(value).alias("__m"), F.stddev_samp(value).alias("__s"))
    out = _ns_join(df, stats, by)
    z = F.when(F.col("__s") > 0, (F.col(value) - F.col("__m")) / F.col("__s"))
    return out.withColumn(name, z).drop("__m", "__s")
