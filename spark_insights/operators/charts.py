"""Chart statistics: each returns the small table a chart draws, never the raw rows.

Histograms count rows per bin with one grouped aggregate. Kernel densities and violin
outlines sum powers of the values per narrow cell first, so what is expanded to the grid
grows with the width of the data in bandwidths, not with the number of values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_insights.operators.quantiles import _ns_join, clean_values, quantiles


def histogram(df: DataFrame, value: str, bins: int = 30, by: Sequence[str] = ()) -> DataFrame:
    """Equal-width bins from the smallest to the largest value; the maximum falls in the last bin.

    Bin ``i`` covers ``[lo + (i-1)w, lo + iw)``. Empty bins are included with count 0; when
    every value is equal there is one bin with ``lower = upper = lo``. No values, no rows.
    """
    by = list(by)
    vals = clean_values(df, value, by)
    stats = vals.groupBy(*by).agg(F.min(value).alias("__lo"), F.max(value).alias("__hi"))
    nbins = F.when(F.col("__lo") == F.col("__hi"), F.lit(1)).otherwise(F.lit(bins))
    width = (F.col("__hi") - F.col("__lo")) / F.lit(float(bins))
    x = F.col(value)
    idx = F.when(F.col("__lo") == F.col("__hi"), F.lit(1)).otherwise(
        F.least(F.floor((x - F.col("__lo")) / width).cast("int") + 1, F.lit(bins)))
    counts = _ns_join(vals, F.broadcast(stats), by).groupBy(*by, idx.alias("bin")).agg(
        F.count(F.lit(1)).alias("count"))
    grid = stats.select(*by, "__lo", "__hi", F.explode(F.sequence(F.lit(1), nbins)).alias("bin"))
    lower = F.when(F.col("__lo") == F.col("__hi"), F.col("__lo")).otherwise(
        F.col("__lo") + (F.col("bin") - 1) * width)
    upper = F.when(F.col("__lo") == F.col("__hi"), F.col("__lo")).otherwise(F.col("__lo") + F.col("bin") * width)
    out = _ns_join(grid, counts, [*by, "bin"], "left")
    return out.select(*by, F.col("bin").cast("int").alias("bin"), lower.alias("lower"), upper.alias("upper"),
                      F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def width_histogram(df: DataFrame, value: str, width: Column | float, by: Sequence[str] = ()) -> DataFrame:
    """Bins ``[b*width, (b+1)*width)`` from the smallest value's bin to the largest's, empty bins kept.

    ``width`` may be a column expression over ``by`` (a different width per group).
    """
    by = list(by)
    w = width if isinstance(width, Column) else F.lit(width)
    vals = clean_values(df, value, by).withColumn("__w", w)
    binned = vals.withColumn("__b", F.floor(F.col(value) / F.col("__w")).cast("long"))
    counts = binned.groupBy(*by, "__b").agg(F.count(F.lit(1)).alias("count"), F.first("__w").alias("__w"))
    span = counts.groupBy(*by).agg(F.min("__b").alias("__bmin"), F.max("__b").alias("__bmax"),
                                   F.first("__w").alias("__w"))
    grid = span.select(*by, "__w", F.explode(F.sequence("__bmin", "__bmax")).alias("__b"))
    out = _ns_join(grid, counts.drop("__w"), [*by, "__b"], "left")
    return out.select(*by, (F.col("__b") * F.col("__w")).alias("lower"), ((F.col("__b") + 1) * F.col("__w")).alias("upper"),
                      F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def nrd0_bandwidth(sd: Column, iqr: Column, n: Column) -> Column:
    """Silverman's rule of thumb: ``0.9 min(sd, iqr/1.34) n^-1/5``, falling back when it is 0."""
    a = F.least(sd, iqr / 1.34)
    b = F.greatest(sd, iqr / 1.34)
    base = F.when(a > 0, a).when(b > 0, b).otherwise(F.lit(1.0))
    return F.lit(0.9) * base * F.pow(n.cast("double"), F.lit(-0.2))


# A kernel is summed per cell of half a bandwidth as a series of this many terms; the rest is below
# 1e-12 of a kernel's height. Beyond REACH bandwidths a kernel adds less than that rest.
SERIES_TERMS = 13
REACH = 9.0


def _hermite(terms: int) -> list[list[int]]:
    """Coefficients, lowest first, of the polynomials He_k in exp(zt - t^2/2) = sum He_k(z) t^k / k!."""
    found = [[1], [0, 1]]
    for k in range(1, terms - 1):
        found.append([a - k * b for a, b in zip([0, *found[k]], [*found[k - 1], 0, 0])])
    return found


def density(df: DataFrame, value: str, by: Sequence[str] = (), points: int = 512, cut: float = 3.0,
            own_range: bool = False, min_n: int = 2) -> DataFrame:
    """Gaussian kernel density per group on an equal-step grid.

    The grid runs from ``min - cut*bw`` to ``max + cut*bw`` (or from min to max when
    ``own_range``, as a violin outline does). Groups with fewer than ``min_n`` values give
    no rows. Returns ``(*by, point, x, density, bw)``.

    Values are shuffled as sums of their powers per cell. Each cell adds a polynomial times a
    Gaussian to the grid points near it, which equals the sum of its values' kernels (a fast Gauss
    transform).
    """
    by = list(by)
    vals = clean_values(df, value, by)
    q = quantiles(vals, value, by, [0.25, 0.75], ["__q1", "__q3"])
    mom = vals.groupBy(*by).agg(F.stddev_samp(value).alias("__sd"), F.min(value).alias("__min"),
                                F.max(value).alias("__max"))
    stats = _ns_join(q, mom, by).where(F.col("n") >= min_n)
    stats = stats.withColumn("bw", nrd0_bandwidth(F.coalesce("__sd", F.lit(0.0)), F.col("__q3") - F.col("__q1"), F.col("n")))
    margin = 0.0 if own_range else cut
    low, high = F.col("__min") - margin * F.col("bw"), F.col("__max") + margin * F.col("bw")
    stats = stats.select(*by, "n", "bw", low.alias("__from"), F.when(low == high, 1).otherwise(points).alias("__npts"),
                         F.when(low == high, 0.0).otherwise((high - low) / max(points - 1, 1)).alias("__step"))

    cell = F.rint(2 * (F.col(value) - F.col("__from")) / F.col("bw"))
    placed = _ns_join(vals, stats, by).withColumn("__cell", cell).withColumn(
        "__t", (F.col(value) - F.col("__from")) / F.col("bw") - F.col("__cell") / 2)
    powers = [F.sum(F.pow("__t", F.lit(float(k)))) / math.factorial(k) for k in range(SERIES_TERMS)]
    own = ["__from", "__npts", "__step", "bw"]
    cells = placed.groupBy(*by, *own, "__cell").agg(*[m.alias(f"__m{k}") for k, m in enumerate(powers)])
    he = _hermite(SERIES_TERMS)
    terms = [sum(he[k][j] * F.col(f"__m{k}") for k in range(j, SERIES_TERMS) if he[k][j]) for j in range(SERIES_TERMS)]

    centre = F.col("__cell") / 2 * F.col("bw")
    first = F.when(F.col("__npts") > 1, F.greatest(F.lit(0.0), (centre - REACH * F.col("bw")) / F.col("__step"))).otherwise(0.0)
    last = F.when(F.col("__npts") > 1, F.least(F.col("__npts") - 1.0, (centre + REACH * F.col("bw")) / F.col("__step"))).otherwise(0.0)
    near = F.sequence(F.ceil(first) + 1, F.floor(last) + 1)
    near = F.when(F.ceil(first) <= F.floor(last), near).otherwise(F.array().cast("array<bigint>"))
    spread = cells.select(*by, *own, "__cell", *[t.alias(f"__c{j}") for j, t in enumerate(terms)], F.explode(near).alias("point"))
    spread = spread.withColumn("__z", (F.col("point") - 1) * F.col("__step") / F.col("bw") - F.col("__cell") / 2)
    series = F.col(f"__c{SERIES_TERMS - 1}")
    for j in reversed(range(SERIES_TERMS - 1)):
        series = series * F.col("__z") + F.col(f"__c{j}")
    summed = spread.groupBy(*by, "point").agg(F.sum(series * F.exp(-F.col("__z") * F.col("__z") / 2)).alias("__k"))

    grid = stats.select("*", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__npts").cast("long"))).alias("point"))
    dens = F.greatest(F.coalesce("__k", F.lit(0.0)), F.lit(0.0)) / (F.col("n") * F.col("bw") * F.lit(math.sqrt(2 * math.pi)))
    return _ns_join(grid, summed, [*by, "point"], "left").select(
        *by, F.col("point").cast("int").alias("point"), (F.col("__from") + (F.col("point") - 1) * F.col("__step")).alias("x"),
        dens.alias("density"), "bw")


def bar_data(df: DataFrame, by: str, value: str, agg: str = "sum", k: int = 25) -> DataFrame:
    """Bar heights by category (sum, mean, median or count), the ``k`` largest, ranked."""
    from spark_insights.operators.ordering import rank_rows
    fns = {"sum": lambda c: F.coalesce(F.sum(c), F.lit(0.0)), "mean": F.avg, "median": F.median, "count": F.count}
    agg_df = df.groupBy(by).agg(fns[agg](F.col(value)).alias(value))
    ranked = rank_rows(agg_df, [F.col(value).desc(), F.col(by)], "rank", consecutive=True)
    return ranked.where(F.col("rank") <= k)


def line_data(df: DataFrame, x: str, y: str, group: Sequence[str] = ()) -> DataFrame:
    """Line points: x, y and optional series keys; rows with a missing x or y dropped."""
    return df.select(*group, x, y).where(F.col(x).isNotNull() & F.col(y).isNotNull())


def scatter_data(df: DataFrame, x: str, y: str, extra: Sequence[str] = ()) -> DataFrame:
    """Scatter points with whichever id columns exist; NaN and null pairs dropped."""
    present = [c for c in extra if c in df.columns]
    cond = F.col(x).isNotNull() & F.col(y).isNotNull() & ~F.isnan(x) & ~F.isnan(y)
    return df.select(*present, x, y).where(cond)
