"""Exact order statistics and the descriptive statistics built on them.

Spark's exact ``percentile`` keeps every distinct value of a group in one task's memory,
which fails when one group holds a large share of the rows. ``order_statistics`` instead
finds exact k-th smallest values in three distributed steps:

1. a mergeable quantile sketch (``percentile_approx``) cuts each group into about
   ``buckets`` value ranges; the small split table is checkpointed so every later step
   sees the same cuts;
2. an exact count per (group, bucket) and a running sum over buckets locate the bucket
   that holds each wanted rank;
3. only the rows of those buckets are collapsed to distinct values with counts and
   ranked, so the ordered window runs over a small slice of one group.

Everything else in this module (quantiles with linear interpolation, medians, trimmed
means, MAD, skew and kurtosis) is aggregates over these order statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spark_insights.functions.numeric import nan_to_null

DEFAULT_BUCKETS = 256


def _ns_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null keys as equal (a null group is still a group)."""
    keys = list(keys)
    if not keys:
        # A global group: the right side is one row per group, i.e. one row in total.
        left = left.withColumn("__g", F.lit(1))
        out = left.join(F.broadcast(right.withColumn("__g", F.lit(1))), "__g", how)
        return out.drop("__g")
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        e = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = e if cond is None else cond & e
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti"):
        return out
    return out.drop(*[f"__r_{k}" for k in keys])


# Per-group tables of up to this many rows are sent to every task.
BROADCAST_GROUPS = 20_000


def _sized(groups: DataFrame, few: bool) -> DataFrame:
    """``groups``, a row or a few per group, marked for a join with the rows of these groups.

    The planner's own choice can be wrong here: it takes unpivoted or aggregated rows for as small
    as the compressed file they come from, and would gather the larger side on the driver.
    """
    return F.broadcast(groups) if few else groups.hint("merge")


def _checkpointed(df: DataFrame) -> DataFrame:
    from spark_insights.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


# Groups up to this many values are ranked directly by one ordered window per group.
DIRECT_MAX_ROWS = 2_000_000


def order_statistics(df: DataFrame, value: str, by: Sequence[str], ranks: DataFrame,
                     buckets: int = DEFAULT_BUCKETS, direct_max_rows: int | None = None,
                     largest: int | None = None, few: bool | None = None) -> DataFrame:
    """Exact k-th smallest values.

    ``df`` holds the values (nulls are ignored); ``ranks`` holds ``(*by, r)`` with 1-based
    ranks ``1 <= r <= n`` of the group. Returns ``(*by, r, value)``.

    One small aggregate first finds the largest group and whether there are only a ``few``
    (callers that know them pass both). When the largest has at most ``direct_max_rows`` values every group is ranked by a window over its distinct values;
    otherwise the sketch-and-bucket path bounds the rows any one task must order.
    """
    by = list(by)
    base = df.select(*by, F.col(value).alias("__x")).where(F.col("__x").isNotNull())
    if largest is None or few is None:
        largest, few = group_sizes(base.groupBy(*by).agg(F.count(F.lit(1)).alias("n")))
    if largest <= (DIRECT_MAX_ROWS if direct_max_rows is None else direct_max_rows):
        return _ranked_values(base, by, ranks.select(*by, "r"), [], few)
    probs = [i / buckets for i in range(1, buckets)]
    splits = _checkpointed(base.groupBy(*by).agg(
        F.percentile_approx("__x", probs, 20 * buckets).alias("__splits")))
    tagged = _ns_join(base, _sized(splits, few), by).withColumn("__b", F.lit(0))
    for k in reversed(range(len(probs).bit_length())):  # binary search for the number of splits below the value
        below = F.get("__splits", F.col("__b") + (2**k - 1)) < F.col("__x")
        tagged = tagged.withColumn("__b", F.col("__b") + F.when(below, 2**k).otherwise(0))
    tagged = tagged.drop("__splits")
    counts = tagged.groupBy(*by, "__b").agg(F.count(F.lit(1)).alias("__c"))
    before = Window.partitionBy(*by).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1) if by else \
        Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("__before", F.coalesce(F.sum("__c").over(before), F.lit(0)))
    targets = _checkpointed(_ns_join(ranks.select(*by, "r"), counts, by).where(
        (F.col("r") > F.col("__before")) & (F.col("r") <= F.col("__before") + F.col("__c"))).select(
        *by, "__b", (F.col("r") - F.col("__before")).alias("__local_r"), "r"))
    wanted = targets.select(*by, "__b").distinct()
    slice_ = _ns_join(tagged, _sized(wanted, few), [*by, "__b"], "left_semi")
    local = _ranked_values(slice_, [*by, "__b"], targets.select(*by, "__b", F.col("__local_r").alias("r"), 
                           F.col("r").alias("__global_r")), ["__global_r"], few)
    return local.select(*by, F.col("__global_r").alias("r"), "value")


def group_sizes(counts: DataFrame) -> tuple[int, bool]:
    """The largest ``n`` of a table with a row per group, and whether the table is small enough to broadcast."""
    largest, groups = counts.agg(F.max("n"), F.count(F.lit(1))).first()
    return largest or 0, groups <= BROADCAST_GROUPS


def _ranked_values(base: DataFrame, keys: Sequence[str], ranks: DataFrame, carry: Sequence[str], few: bool) -> DataFrame:
    """Values at ranks ``r`` within ``keys`` groups, from a running count over distinct values."""
    keys = list(keys)
    distinct_vals = base.groupBy(*keys, "__x").agg(F.count(F.lit(1)).alias("__m"))
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    upto = w.orderBy("__x").rowsBetween(Window.unboundedPreceding, 0)
    distinct_vals = distinct_vals.withColumn("__hi", F.sum("__m").over(upto)).withColumn(
        "__lo", F.col("__hi") - F.col("__m"))
    hit = _ns_join(distinct_vals, _sized(ranks, few), keys).where((F.col("r") > F.col("__lo")) & (F.col("r") <= F.col("__hi")))
    return hit.select(*keys, "r", *carry, F.col("__x").alias("value"))


def clean_values(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Project ``by`` and the value, dropping nulls and NaN."""
    return df.select(*by, nan_to_null(F.col(value).cast("double")).alias(value)).where(F.col(value).isNotNull())


def quantiles(df: DataFrame, value: str, by: Sequence[str], probs: Sequence[float],
              names: Sequence[str] | None = None, with_n: bool = True) -> DataFrame:
    """Linear-interpolation quantiles (position ``1 + p(n - 1)``) of non-null, non-NaN values.

    Returns one row per group with ``n`` and one column per probability.
    """
    by = list(by)
    names = list(names or [f"q{int(round(p * 100))}" for p in probs])
    vals = clean_values(df, value, by)
    n = _checkpointed(vals.groupBy(*by).agg(F.count(F.lit(1)).alias("n")))
    largest, few = group_sizes(n)
    pos = [F.lit(1.0) + F.lit(float(p)) * (F.col("n") - 1) for p in probs]
    rank_list = F.array_distinct(F.flatten(F.array(*[F.array(F.floor(h), F.ceil(h)) for h in pos])))
    ranks = n.select(*by, F.explode(rank_list).alias("r")).withColumn("r", F.col("r").cast("long"))
    stats = order_statistics(vals, value, by, ranks, largest=largest, few=few)
    packed = stats.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("r", "value"))).alias("__m"))
    out = _ns_join(n, packed, by, "left")
    cols = []
    for h, name in zip(pos, names):
        lo = F.element_at("__m", F.floor(h).cast("long"))
        hi = F.element_at("__m", F.ceil(h).cast("long"))
        cols.append((lo + (h - F.floor(h)) * (hi - lo)).alias(name))
    keep = [*by, "n"] if with_n else by
    return out.select(*keep, *cols)


def describe(df: DataFrame, value: str, by: Sequence[str] = (), trim: float = 0.1) -> DataFrame:
    """n, mean, sd, median, trimmed mean, MAD, min, max, range, skew, kurtosis and se.

    Skew and kurtosis are the type-3 forms: ``g1 ((n-1)/n)^1.5`` and
    ``(g2 + 3)((n-1)/n)^2 - 3``. The trimmed mean drops ``floor(trim * n)`` values at each
    end; MAD is ``1.4826 * median(|x - median|)``. Undefined values are null.
    """
    by = list(by)
    vals = clean_values(df, value, by)
    moments = _checkpointed(vals.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("sd"),
        F.min(value).alias("min"), F.max(value).alias("max"),
        F.skewness(value).alias("__g1"), F.kurtosis(value).alias("__g2")))
    # Median and the trimmed mean's two boundary order statistics come from one pass.
    k = F.floor(F.lit(trim) * F.col("n")).cast("long")
    h = (F.col("n") + 1) / 2.0
    ranks = moments.select(*by, F.explode(F.array_distinct(F.array(
        F.floor(h).cast("long"), F.ceil(h).cast("long"), k + 1, F.col("n") - k))).alias("r"))
    largest, few = group_sizes(moments)
    stats = order_statistics(vals, value, by, ranks.where(F.col("r") >= 1), largest=largest, few=few)
    packed = stats.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("r", "value"))).alias("__m"))
    info = _checkpointed(_ns_join(moments.select(*by, "n", k.alias("k"), h.alias("__h")), packed, by))

    def at(r):
        return F.element_at("__m", r.cast("long"))

    med = info.select(*by, ((at(F.floor("__h")) + at(F.ceil("__h"))) / 2).alias("median"))
    bnd = info.select(*by, "n", "k", at(F.col("k") + 1).alias("__vlo"), at(F.col("n") - F.col("k")).alias("__vhi"))
    x = F.col(value)
    joined = _ns_join(vals, _sized(bnd, few), by)
    trimmed = joined.groupBy(*by).agg(
        F.sum(F.when((x > F.col("__vlo")) & (x < F.col("__vhi")), x)).alias("__inner"),
        F.sum(F.when(x <= F.col("__vlo"), 1).otherwise(0)).alias("__le_lo"),
        F.sum(F.when(x < F.col("__vhi"), 1).otherwise(0)).alias("__lt_hi"),
        F.first("__vlo").alias("__vlo"), F.first("__vhi").alias("__vhi"),
        F.first("n").alias("__n"), F.first("k").alias("__k"))
    keep_n = F.col("__n") - 2 * F.col("__k")
    trimmed_mean = F.when(
        F.col("__vlo") == F.col("__vhi"), F.col("__vlo")).otherwise(
        (F.coalesce(F.col("__inner"), F.lit(0.0))
         + F.col("__vlo") * (F.col("__le_lo") - F.col("__k"))
         + F.col("__vhi") * (F.col("__n") - F.col("__k") - F.col("__lt_hi"))) / keep_n)
    trimmed = trimmed.select(*by, trimmed_mean.alias("trimmed"))
    # MAD: median of absolute deviations from the group median.
    dev = _ns_join(vals, _sized(med, few), by).select(*by, F.abs(x - F.col("median")).alias("__dev"))
    mad = quantiles(dev, "__dev", by, [0.5], ["__mad"], with_n=False)
    out = _ns_join(_ns_join(_ns_join(moments, med, by, "left"), trimmed, by, "left"), mad, by, "left")
    n = F.col("n").cast("double")
    ratio = (n - 1) / n
    return out.select(
        *by, F.col("n").cast("long").alias("n"), "mean", "sd", "median", "trimmed",
        (F.lit(1.4826) * F.col("__mad")).alias("mad"), "min", "max",
        (F.col("max") - F.col("min")).alias("range"),
        (F.col("__g1") * F.pow(ratio, 1.5)).alias("skew"),
        ((F.col("__g2") + 3) * F.pow(ratio, 2) - 3).alias("kurtosis"),
        F.try_divide(F.col("sd"), F.sqrt(n)).alias("se"))


def box_stats(df: DataFrame, value: str, by: Sequence[str] = (), coef: float = 1.5) -> DataFrame:
    """Quartiles and whiskers: the last points within ``coef`` IQR of the box, clamped to the box.

    Returns ``(*by, n, q1, median, q3, lower, upper, outliers)``.
    """
    by = list(by)
    vals = clean_values(df, value, by)
    q = _checkpointed(quantiles(vals, value, by, [0.25, 0.5, 0.75], ["q1", "median", "q3"]))
    few = group_sizes(q)[1]
    iqr = F.col("q3") - F.col("q1")
    fences = q.withColumn("__lf", F.col("q1") - coef * iqr).withColumn("__uf", F.col("q3") + coef * iqr)
    x = F.col(value)
    wh = _ns_join(vals, _sized(fences.select(*by, "__lf", "__uf"), few), by).groupBy(*by).agg(
        F.min(F.when(x >= F.col("__lf"), x)).alias("__lo"), F.max(F.when(x <= F.col("__uf"), x)).alias("__hi"))
    out = _checkpointed(_ns_join(q, wh, by, "left"))
    out = out.withColumn("lower", F.least(F.col("__lo"), F.col("q1"))).withColumn(
        "upper", F.greatest(F.col("__hi"), F.col("q3")))
    outl = _ns_join(vals, _sized(out.select(*by, "lower", "upper"), few), by).groupBy(*by).agg(
        F.sum(F.when((x < F.col("lower")) | (x > F.col("upper")), 1).otherwise(0)).cast("long").alias("outliers"))
    return _ns_join(out, outl, by, "left").select(
        *by, F.col("n").cast("long").alias("n"), "q1", "median", "q3", "lower", "upper", "outliers")


def box_outliers(df: DataFrame, value: str, by: Sequence[str] = (), coef: float = 1.5) -> DataFrame:
    """Rows of ``df`` whose value lies strictly beyond their group's whiskers."""
    by = list(by)
    stats = _checkpointed(box_stats(df, value, by, coef).select(*by, "n", "lower", "upper"))
    stats = _sized(stats.drop("n"), group_sizes(stats)[1])
    x = nan_to_null(F.col(value))
    joined = _ns_join(df.where(x.isNotNull()), stats, by)
    return joined.where((F.col(value) < F.col("lower")) | (F.col(value) > F.col("upper")))
