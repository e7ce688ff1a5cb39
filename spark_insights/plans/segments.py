"""Grocery customers: spend shares, k-means segments and their profiles, store-visit tables.

``grocery_spend`` holds spend per customer in 13 categories (some customers have two rows
to be summed); ``store_visits`` holds one row per customer visit week with demographics.
Spend is reshaped to long form once (``spend_long``) and every share, z-score, cluster
and profile is computed from it. Clustering runs on one 13-dimensional vector per
customer, a table that grows with customers, not with visits or purchases.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_insights.functions.numeric import nan_to_null
from spark_insights.operators.charts import density
from spark_insights.operators.clustering import (
    assemble, best_of_starts, elbow_curve, numbered_labels, principal_axes, silhouette_curve,
)
from spark_insights.operators.profile import balance_table, level_counts, skim
from spark_insights.operators.quantiles import box_stats
from spark_insights.operators.regression import fit_logistic
from spark_insights.operators.rows import as_category, rank_from
from spark_insights.session import materialize, scratch_path
from spark_insights.sources.tables import SPEND_CATEGORIES, read_table

# Declared level orders of the visit demographics.
INCOME_LEVELS = ("low", "lower-mid", "upper-mid", "high")
AGE_LEVELS = ("18-29", "30-39", "40-49", "50-59", "60-69", "70+")
EDUC_LEVELS = ("N/A or no schooling", "Less HS", "HS", "Some College", "College", "Grad School")
DECLARED = {"income_level": INCOME_LEVELS, "age_bins": AGE_LEVELS, "educ": EDUC_LEVELS}

VERSION_COLUMNS = ("cust_id", "brand", "gender", "age_bins", "educ", "income_level", "density_cat", "store1_dist",
                   "store2_dist", "store1_rtg", "store2_rtg", "kids", "visits")
DEMOGRAPHICS = ("gender", "age_bins", "educ", "income_level", "density_cat")
VISIT_NUMERICS = ("store1_dist", "store2_dist", "store1_rtg", "store2_rtg", "kids", "visits")


# --------------------------------------------------------------------------- spend

def spend_long(grocery: DataFrame) -> DataFrame:
    """(cust_id, category, spend): a customer's rows summed per category, null and NaN ignored."""
    long = grocery.select("cust_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("category"), nan_to_null(f"purch_{c}").alias("v")) for c in SPEND_CATEGORIES])).alias(
        "s")).select("cust_id", "s.category", "s.v")
    return long.groupBy("cust_id", "category").agg(F.coalesce(F.sum("v"), F.lit(0.0)).alias("spend"))


def shares_frame(grocery: DataFrame) -> DataFrame:
    """(cust_id, category, spend, total_spend, share); share is null when the total is 0."""
    s = spend_long(grocery)
    totals = s.groupBy("cust_id").agg(F.sum("spend").alias("total_spend"))
    out = s.join(totals, "cust_id")
    return out.withColumn("share", F.when(F.col("total_spend") != 0, F.col("spend") / F.col("total_spend")))


def spend_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer spend per category, total spend and each category's share."""
    return shares_frame(read_table(spark, data_dir, "grocery_spend")).select(
        "cust_id", "category", "spend", "total_spend", "share")


def zscores_frame(shares: DataFrame) -> DataFrame:
    """(cust_id, category, z): shares z-scored per category over customers with a positive total."""
    s = shares.where(F.col("total_spend") != 0)
    stats = s.groupBy("category").agg(F.avg("share").alias("__m"), F.stddev_samp("share").alias("__s"))
    z = F.when(F.col("__s") > 0, (F.col("share") - F.col("__m")) / F.col("__s"))
    return s.join(F.broadcast(stats), "category").select("cust_id", "category", z.alias("z"))


def standardized_spend_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return zscores_frame(shares_frame(read_table(spark, data_dir, "grocery_spend")))


def points_frame(z: DataFrame) -> DataFrame:
    """One 13-dimensional vector per customer with every z non-null, in the fixed category order."""
    wide = z.groupBy("cust_id").pivot("category", list(SPEND_CATEGORIES)).agg(F.first("z"))
    return assemble(wide, "cust_id", list(SPEND_CATEGORIES))


def clustering_points(spark: SparkSession, data_dir: str) -> DataFrame:
    grocery = read_table(spark, data_dir, "grocery_spend")
    return materialize(points_frame(zscores_frame(shares_frame(grocery))))


# --------------------------------------------------------------------------- k-means

def segment_labels(points: DataFrame, k: int = 7, starts: int = 25, seed: int = 2025):
    model, wss = best_of_starts(points, k, starts, seed, len(SPEND_CATEGORIES))
    return numbered_labels(model, points, "cust_id"), wss


def kmeans_segments(spark: SparkSession, data_dir: str, k: int = 7, starts: int = 25, seed: int = 2025) -> DataFrame:
    """Cluster label per customer: best of ``starts`` seeded k-means fits, numbered by size."""
    labels, _ = segment_labels(clustering_points(spark, data_dir), k, starts, seed)
    return labels


def kmeans_elbow_curve(spark: SparkSession, data_dir: str, k_max: int = 20, seed: int = 2025) -> DataFrame:
    """Exact within-cluster sum of squares for k = 1..k_max."""
    curve = elbow_curve(clustering_points(spark, data_dir), len(SPEND_CATEGORIES), k_max, seed)
    return spark.createDataFrame(curve, "k int, wss double")


def silhouette_curve_query(spark: SparkSession, data_dir: str, k_max: int = 20, seed: int = 2025) -> DataFrame:
    """Mean squared-Euclidean silhouette for k = 2..k_max and the best k."""
    curve = silhouette_curve(clustering_points(spark, data_dir), k_max, seed)
    best = max(curve, key=lambda r: (r[1], -r[0]))[0] if curve else None
    rows = [(k, s, "squared_euclidean", k == best) for k, s in curve]
    return spark.createDataFrame(rows, "k int, silhouette double, metric string, best boolean")


def projection_frame(points: DataFrame, labels: DataFrame) -> DataFrame:
    axes = principal_axes(points, len(SPEND_CATEGORIES), 2)
    from pyspark.ml.functions import vector_to_array
    arr = points.select("cust_id", vector_to_array("features").alias("__v"))
    pcs = [sum(F.col("__v")[i] * F.lit(a) for i, a in enumerate(axis)) for axis in axes]
    return arr.join(labels, "cust_id").select("cust_id", "cluster", pcs[0].alias("pc1"), pcs[1].alias("pc2"))


def cluster_projection(spark: SparkSession, data_dir: str, k: int = 7, starts: int = 25, seed: int = 2025) -> DataFrame:
    """Customers projected onto the first two principal axes of their z-scores, with their cluster."""
    points = clustering_points(spark, data_dir)
    labels, _ = segment_labels(points, k, starts, seed)
    return projection_frame(points, labels)


def profiles_frame(labels: DataFrame, shares: DataFrame) -> DataFrame:
    sizes = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("customers"))
    joined = labels.join(shares.select("cust_id", "category", "share"), "cust_id")
    prof = joined.groupBy("cluster", "category").agg(F.avg("share").alias("mean_share"))
    return prof.join(sizes, "cluster").select("cluster", "category", "customers", "mean_share")


def heatmap_frame(profiles: DataFrame) -> DataFrame:
    stats = profiles.groupBy("category").agg(F.avg("mean_share").alias("__m"), F.stddev_samp("mean_share").alias("__s"))
    v = F.when(F.col("__s") > 0, (F.col("mean_share") - F.col("__m")) / F.col("__s"))
    return profiles.join(stats, "category").select("cluster", "category", v.alias("value"))


def _labels_and_shares(spark: SparkSession, data_dir: str, k: int, starts: int, seed: int):
    grocery = read_table(spark, data_dir, "grocery_spend")
    shares = materialize(shares_frame(grocery))
    points = materialize(points_frame(zscores_frame(shares)))
    labels, wss = segment_labels(points, k, starts, seed)
    return materialize(labels), shares, points, wss


def cluster_profiles(spark: SparkSession, data_dir: str, k: int = 7, starts: int = 25, seed: int = 2025) -> DataFrame:
    """Mean (unscaled) spend share of each category per cluster."""
    labels, shares, _, _ = _labels_and_shares(spark, data_dir, k, starts, seed)
    return profiles_frame(labels, shares)


def cluster_heatmap(spark: SparkSession, data_dir: str, k: int = 7, starts: int = 25, seed: int = 2025) -> DataFrame:
    """Each category's cluster means z-scored across clusters."""
    labels, shares, _, _ = _labels_and_shares(spark, data_dir, k, starts, seed)
    return heatmap_frame(profiles_frame(labels, shares))


def balance_by_cluster(labels: DataFrame, versions: DataFrame) -> DataFrame:
    joined = labels.join(versions, "cust_id", "left")
    return level_counts(joined, ["cluster"], [*DEMOGRAPHICS, "brand"])


def cluster_demographic_balance(spark: SparkSession, data_dir: str, k: int = 7, starts: int = 25,
                                seed: int = 2025) -> DataFrame:
    """Count and percent of each demographic level per cluster (null is a level)."""
    labels, _, _, _ = _labels_and_shares(spark, data_dir, k, starts, seed)
    return balance_by_cluster(labels, versions_frame(read_table(spark, data_dir, "store_visits")))


def customer_segmentation(spark: SparkSession, data_dir: str, k: int = 7, starts: int = 25, seed: int = 2025,
                          output_dir: str | None = None) -> DataFrame:
    """Segmentation end to end: labels, profiles, heat map, balance and the fit's WSS are written.

    Returns one row per cluster: size, mean total spend, top category and visitors.
    """
    out = output_dir or scratch_path(spark, "customer_segmentation")
    labels, shares, _, wss = _labels_and_shares(spark, data_dir, k, starts, seed)
    visits = read_table(spark, data_dir, "store_visits")
    profiles = profiles_frame(labels, shares)
    labels.write.parquet(f"{out}/labels")
    profiles.write.parquet(f"{out}/profiles")
    heatmap_frame(profiles).write.parquet(f"{out}/heatmap")
    balance_by_cluster(labels, versions_frame(visits)).write.parquet(f"{out}/demographic_balance")
    spark.createDataFrame([(k, starts, seed, wss)], "k int, starts int, seed int, wss double").write.parquet(f"{out}/fit")
    totals = shares.select("cust_id", "total_spend").distinct()
    from pyspark.sql import Window
    top = profiles.withColumn("__r", F.row_number().over(
        Window.partitionBy("cluster").orderBy(F.desc("mean_share"), "category"))).where(F.col("__r") == 1).select(
        "cluster", F.col("category").alias("top_category"))
    visitors = visits.select("cust_id").distinct().withColumn("__v", F.lit(1))
    members = labels.join(totals, "cust_id").join(visitors, "cust_id", "left")
    summary = members.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("total_spend").alias("mean_total_spend"),
        F.count("__v").alias("visitors"))
    return summary.join(top, "cluster").select("cluster", "customers", "mean_total_spend", "top_category", "visitors")


# --------------------------------------------------------------------------- visits

def versions_frame(visits: DataFrame) -> DataFrame:
    """One row per distinct customer version, undeclared levels null, with level ranks."""
    v = visits
    for col, levels in DECLARED.items():
        v = as_category(v, col, levels)
    v = v.select(*VERSION_COLUMNS).distinct()
    return v.withColumns({"income_rank": rank_from("income_level", INCOME_LEVELS),
                          "age_rank": rank_from("age_bins", AGE_LEVELS),
                          "educ_rank": rank_from("educ", EDUC_LEVELS)})


def customer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions_frame(read_table(spark, data_dir, "store_visits"))


def visit_level_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit rows whose income, age or education value is not a declared level."""
    visits = read_table(spark, data_dir, "store_visits")
    long = visits.select("x", "cust_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("variable"), F.col(c).alias("value"),
                 F.coalesce(F.col(c).isin(*levels), F.lit(False)).alias("ok")) for c, levels in DECLARED.items()])).alias(
        "v")).select("x", "v.variable", "cust_id", "v.value", "v.ok")
    return long.where(F.col("value").isNotNull() & ~F.col("ok")).select("x", "variable", "cust_id", "value")


def customer_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories, customers, visitors, weeks and mean total spend, in one row."""
    from spark_insights.operators.aggregates import attach_scalars
    grocery = read_table(spark, data_dir, "grocery_spend")
    visits = read_table(spark, data_dir, "store_visits")
    totals = spend_long(grocery).groupBy("cust_id").agg(F.sum("spend").alias("total_spend"))
    g = totals.agg(F.count(F.lit(1)).alias("customers"), F.avg("total_spend").alias("mean_total_spend"))
    v = visits.agg(F.count_distinct("cust_id").alias("visitors"))
    w = visits.select("week").distinct().agg(F.count(F.lit(1)).alias("weeks"))
    out = attach_scalars(attach_scalars(g, v), w)
    return out.select(F.lit(len(SPEND_CATEGORIES)).alias("categories"), "customers", "visitors", "weeks",
                      "mean_total_spend")


def category_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: mean, SD, min, max and a '[min-max]' label of per-customer spend."""
    s = spend_long(read_table(spark, data_dir, "grocery_spend"))
    agg = s.groupBy("category").agg(F.count(F.lit(1)).alias("customers"), F.avg("spend").alias("mean"),
                                    F.stddev_samp("spend").alias("sd"), F.min("spend").alias("min"),
                                    F.max("spend").alias("max"))
    label = F.concat(F.lit("["), F.format_string("%.2f", "min"), F.lit("-"), F.format_string("%.2f", "max"), F.lit("]"))
    return agg.withColumn("range", label)


def category_spend_density(spark: SparkSession, data_dir: str, points: int = 512) -> DataFrame:
    """Kernel density of per-customer spend per category within one SD of the category mean."""
    from spark_insights.operators.rows import trim_group_outliers
    s = spend_long(read_table(spark, data_dir, "grocery_spend"))
    kept = trim_group_outliers(s, "spend", ["category"], 1.0)
    return density(kept, "spend", ["category"], points=points, cut=3.0).select("category", "point", "x", "density", "bw")


def spend_by_demographic(spark: SparkSession, data_dir: str, by: str = "income_level") -> DataFrame:
    """Total spend per customer version, summarised by the levels of one demographic."""
    if by not in ("income_level", "gender", "age_bins", "educ"):
        raise ValueError("by must be income_level, gender, age_bins or educ")
    totals = spend_long(read_table(spark, data_dir, "grocery_spend")).groupBy("cust_id").agg(
        F.sum("spend").alias("total_spend"))
    joined = versions_frame(read_table(spark, data_dir, "store_visits")).join(totals, "cust_id").select(
        F.col(by).alias("level"), "total_spend")
    mom = joined.groupBy("level").agg(F.count(F.lit(1)).alias("customers"), F.avg("total_spend").alias("mean"),
                                      F.stddev_samp("total_spend").alias("sd"))
    box = box_stats(joined, "total_spend", ["level"]).select("level", "q1", "median", "q3", "lower", "upper")
    return mom.join(box, mom["level"].eqNullSafe(box["level"]), "left").select(
        mom["level"], "customers", "mean", "sd", "q1", "median", "q3", "lower", "upper")


def weekly_brand_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit rows and distinct shoppers per (week, brand)."""
    v = read_table(spark, data_dir, "store_visits")
    return v.groupBy("week", "brand").agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("cust_id").alias("shoppers"))


def weekly_brand_traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each brand's share of a week's visit rows."""
    from spark_insights.operators.windows import share_within
    v = read_table(spark, data_dir, "store_visits")
    return share_within(v, ["week"], "brand", count_name="visits").select("week", "brand", "visits", "share")


MIX_VARIABLES = ("brand", "gender", "age_bins", "educ", "income_level")


def customer_mix_frame(visits: DataFrame) -> DataFrame:
    """Who shops each week: visits per level of the brand and the demographics, and their share of the week.

    Undeclared levels of income, age and education count as null, which is a level of its own.

    Returns:
        ``week``, ``variable`` (one of ``MIX_VARIABLES``), ``level``, ``visits`` and ``share``.
    """
    v = visits
    for col, levels in DECLARED.items():
        v = as_category(v, col, levels)
    counts = level_counts(v.select("week", *MIX_VARIABLES), ["week"], MIX_VARIABLES)
    return counts.select("week", "variable", "level", F.col("n").alias("visits"), (F.col("pct") / 100).alias("share"))


def store_dashboard_report(spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 7,
                           starts: int = 25, seed: int = 2025) -> DataFrame:
    """The store dashboard end to end; returns the weekly customer mix.

    Writes under ``output_dir``: headline figures, grocery spend per category with its density, spend by
    each demographic, descriptives of all customers, visits and children by brand, weekly traffic per
    brand, and the diet segments' profiles, heat map and demographic balance. The segments are fitted
    once for all three tables.
    """
    from spark_insights.plans.retail import _write_reports
    out = output_dir or scratch_path(spark, "store_dashboard_report")
    visits = read_table(spark, data_dir, "store_visits")
    versions = materialize(versions_frame(visits))
    labels, shares, _, _ = _labels_and_shares(spark, data_dir, k, starts, seed)
    profiles = materialize(profiles_frame(labels, shares))
    reports = {
        "headline_figures": customer_kpis(spark, data_dir),
        "category_spend": category_spend_summary(spark, data_dir),
        "category_spend_density": category_spend_density(spark, data_dir),
        **{f"spend_by_{by}": spend_by_demographic(spark, data_dir, by) for by in ("income_level", "gender", "age_bins", "educ")},
        "customer_descriptives": balance_table(versions, [], DEMOGRAPHICS, VISIT_NUMERICS),
        "visits_by_brand": visits_by_brand_box(spark, data_dir),
        "weekly_brand_traffic": weekly_brand_traffic(spark, data_dir),
        "segment_profiles": profiles,
        "segment_heatmap": heatmap_frame(profiles),
        "segment_demographics": balance_by_cluster(labels, versions),
        "weekly_customer_mix": customer_mix_frame(visits),
    }
    _write_reports(spark, reports, out)
    return spark.read.parquet(f"{out}/weekly_customer_mix")


def visits_by_brand_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of visits and children per customer version, by brand."""
    versions = versions_frame(read_table(spark, data_dir, "store_visits"))
    long = versions.select("brand", F.explode(F.array(
        F.struct(F.lit("visits").alias("variable"), F.col("visits").cast("double").alias("x")),
        F.struct(F.lit("kids").alias("variable"), F.col("kids").cast("double").alias("x")))).alias("v")).select(
        "brand", "v.variable", "v.x")
    return box_stats(long, "x", ["brand", "variable"])


def visits_violin_by_brand(spark: SparkSession, data_dir: str, points: int = 512) -> DataFrame:
    """Density of visits per customer version for each brand, over the brand's own range."""
    versions = versions_frame(read_table(spark, data_dir, "store_visits"))
    return density(versions, "visits", ["brand"], points=points, own_range=True).select("brand", "point", "x", "density")


def visit_demographics_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance table of customer versions by brand."""
    versions = versions_frame(read_table(spark, data_dir, "store_visits"))
    return balance_table(versions, ["brand"], DEMOGRAPHICS, VISIT_NUMERICS)


def visits_skim(spark: SparkSession, data_dir: str, by: Sequence[str] = ()) -> DataFrame:
    """Type-aware summary of every visit column, optionally per group."""
    return skim(read_table(spark, data_dir, "store_visits"), by)


def store_choice_frame(visits: DataFrame) -> DataFrame:
    """Estimate how the stores' distances and ratings drive the choice of the first store.

    Logistic regression over all visits with a known choice, both distances and both ratings; a
    repeated visit counts each time.

    Returns:
        A row per term (``intercept``, ``distance``, ``rating``; the latter two as store 1 minus store 2)
        with ``coefficient`` in log-odds and ``std_error``, both null without a unique finite estimate,
        and the number of ``visits``.
    """
    def gap(name: str):
        return nan_to_null(f"store1_{name}") - nan_to_null(f"store2_{name}")
    known = visits.where(F.col("store_choice").isin("store1", "store2")).select(
        (F.col("store_choice") == "store1").alias("first"), gap("dist").alias("distance"), gap("rtg").alias("rating")).dropna()
    fit = fit_logistic(materialize(known), "first", ["distance", "rating"])
    none = (None,) * 3
    rows = zip(("intercept", "distance", "rating"), fit.coefficients or none, fit.std_errors or none, (fit.rows,) * 3)
    return visits.sparkSession.createDataFrame(list(rows), "term string, coefficient double, std_error double, visits long")


def store_choice_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How distance and rating drive which of the two stores a customer visits."""
    return store_choice_frame(read_table(spark, data_dir, "store_visits"))


def _spend_long_sql() -> str:
    parts = " UNION ALL ".join(
        f"SELECT cust_id, '{c}' AS category, CASE WHEN CAST(purch_{c} AS VARCHAR) = 'nan' THEN NULL ELSE purch_{c} END AS v "
        f"FROM grocery_spend" for c in SPEND_CATEGORIES)
    return f"""
WITH raw AS ({parts}),
spend AS (SELECT cust_id, category, coalesce(sum(v), 0.0) AS spend FROM raw GROUP BY cust_id, category),
tot AS (SELECT cust_id, sum(spend) AS total_spend FROM spend GROUP BY cust_id),
shares AS (SELECT s.cust_id, s.category, s.spend, t.total_spend,
                  CASE WHEN t.total_spend <> 0 THEN s.spend / t.total_spend END AS share
           FROM spend s JOIN tot t USING (cust_id))
"""


# Reference SQL (DuckDB): spend, total and share per customer and category.
SPEND_SHARES_SQL = _spend_long_sql() + "SELECT cust_id, category, spend, total_spend, share FROM shares"

# Reference SQL (DuckDB): z-scored shares per category.
STANDARDIZED_SPEND_SHARES_SQL = _spend_long_sql() + """
, pos AS (SELECT * FROM shares WHERE total_spend <> 0),
st AS (SELECT category, avg(share) AS m, stddev_samp(share) AS s FROM pos GROUP BY category)
SELECT p.cust_id, p.category, CASE WHEN st.s > 0 THEN (p.share - st.m) / st.s END AS z
FROM pos p JOIN st USING (category)
"""

# Reference SQL (DuckDB): per-category spend summary with a [min-max] label.
CATEGORY_SPEND_SUMMARY_SQL = _spend_long_sql() + """
SELECT category, count(*) AS customers, avg(spend) AS mean, stddev_samp(spend) AS sd, min(spend) AS min,
       max(spend) AS max, '[' || printf('%.2f', min(spend)) || '-' || printf('%.2f', max(spend)) || ']' AS range
FROM shares GROUP BY category
"""

# Reference SQL (DuckDB): headline store figures.
CUSTOMER_KPIS_SQL = _spend_long_sql() + f"""
SELECT CAST({len(SPEND_CATEGORIES)} AS INTEGER) AS categories,
       (SELECT count(*) FROM (SELECT DISTINCT cust_id FROM shares)) AS customers,
       (SELECT count(DISTINCT cust_id) FROM store_visits) AS visitors,
       (SELECT count(DISTINCT week) FROM store_visits) AS weeks,
       (SELECT avg(total_spend) FROM (SELECT DISTINCT cust_id, total_spend FROM shares)) AS mean_total_spend
"""

# Reference SQL (DuckDB): visit rows and shoppers per week and brand.
WEEKLY_BRAND_TRAFFIC_SQL = """
SELECT week, brand, count(*) AS visits, count(DISTINCT cust_id) AS shoppers FROM store_visits GROUP BY week, brand
"""

# Reference SQL (DuckDB): each brand's share of a week's visit rows.
WEEKLY_BRAND_TRAFFIC_SHARE_SQL = """
WITH a AS (SELECT week, brand, count(*) AS visits FROM store_visits GROUP BY week, brand)
SELECT week, brand, visits, visits / sum(visits) OVER (PARTITION BY week) AS share FROM a
"""


def _violations_sql() -> str:
    def lst(levels):
        return ", ".join("'" + v + "'" for v in levels)
    parts = " UNION ALL ".join(
        f"SELECT x, '{c}' AS variable, cust_id, {c} AS value FROM store_visits "
        f"WHERE {c} IS NOT NULL AND {c} NOT IN ({lst(levels)})" for c, levels in DECLARED.items())
    return parts


# Reference SQL (DuckDB): visit rows holding undeclared levels.
VISIT_LEVEL_VIOLATIONS_SQL = _violations_sql()


def _versions_sql() -> str:
    def lst(levels):
        return ", ".join("'" + v + "'" for v in levels)
    cols = []
    for c in VERSION_COLUMNS:
        if c in DECLARED:
            cols.append(f"CASE WHEN {c} IN ({lst(DECLARED[c])}) THEN {c} END AS {c}")
        else:
            cols.append(c)
    ranks = ", ".join(f"CAST(list_position([{lst(levels)}], {c}) AS INTEGER) AS {name}" for c, levels, name in (
        ("income_level", INCOME_LEVELS, "income_rank"), ("age_bins", AGE_LEVELS, "age_rank"),
        ("educ", EDUC_LEVELS, "educ_rank")))
    return f"WITH d AS (SELECT DISTINCT {', '.join(cols)} FROM store_visits) SELECT *, {ranks} FROM d"


# Reference SQL (DuckDB): one row per customer version with declared level ranks.
CUSTOMER_VERSIONS_SQL = _versions_sql()


def _box_by_sql(base: str, groups: list[str]) -> str:
    """Box statistics of ``base(<groups>, x)`` per group; null group values form groups."""
    g = ", ".join(groups)
    on = " AND ".join(f"b.{c} IS NOT DISTINCT FROM q.{c}" for c in groups)
    on_f = " AND ".join(f"b.{c} IS NOT DISTINCT FROM f.{c}" for c in groups)
    bg = ", ".join(f"b.{c}" for c in groups)
    return f"""
WITH base AS ({base}),
b AS (SELECT {g}, x FROM base WHERE x IS NOT NULL),
q AS (SELECT {g}, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM b GROUP BY {g}),
w AS (SELECT {bg}, min(x) FILTER (WHERE x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lo,
             max(x) FILTER (WHERE x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS hi FROM b JOIN q ON {on} GROUP BY {bg}),
f AS (SELECT q.*, least(w.lo, q.q1) AS lower, greatest(w.hi, q.q3) AS upper FROM q JOIN w ON
      {" AND ".join(f"q.{c} IS NOT DISTINCT FROM w.{c}" for c in groups)}),
c AS (SELECT {bg}, count(*) FILTER (WHERE x < f.lower OR x > f.upper) AS outliers FROM b JOIN f ON {on_f} GROUP BY {bg})
SELECT {", ".join(f"f.{c}" for c in groups)}, f.n, f.q1, f.median, f.q3, f.lower, f.upper, c.outliers
FROM f JOIN c ON {" AND ".join(f"f.{c} IS NOT DISTINCT FROM c.{c}" for c in groups)}
"""


# Reference SQL (DuckDB): box statistics of visits and children per customer version, by brand.
VISITS_BY_BRAND_BOX_SQL = _box_by_sql(
    f"WITH v AS ({CUSTOMER_VERSIONS_SQL}) SELECT brand, 'visits' AS variable, CAST(visits AS DOUBLE) AS x FROM v "
    f"UNION ALL SELECT brand, 'kids', CAST(kids AS DOUBLE) FROM v", ["brand", "variable"])


def _spend_by_level_sql() -> str:
    return _spend_long_sql() + f""", v AS ({CUSTOMER_VERSIONS_SQL}),
j AS (SELECT v.income_level AS level, t.total_spend AS x
      FROM v JOIN (SELECT DISTINCT cust_id, total_spend FROM shares) t USING (cust_id)),
box AS ({_box_by_sql("SELECT * FROM j", ["level"])}),
m AS (SELECT level, avg(x) AS mean, stddev_samp(x) AS sd FROM j GROUP BY level)
SELECT box.level, box.n AS customers, m.mean, m.sd, box.q1, box.median, box.q3, box.lower, box.upper
FROM box JOIN m ON box.level IS NOT DISTINCT FROM m.level
"""


# Reference SQL (DuckDB): total spend per customer version by income level.
SPEND_BY_DEMOGRAPHIC_SQL = _spend_by_level_sql()


def _balance_sql() -> str:
    cats = " UNION ALL ".join(
        f"SELECT brand, '{c}' AS variable, {c} AS level FROM v" for c in DEMOGRAPHICS)
    nums = " UNION ALL ".join(
        f"SELECT brand, '{c}' AS variable, CASE WHEN CAST({c} AS VARCHAR) = 'nan' THEN NULL ELSE CAST({c} AS DOUBLE) END AS x "
        f"FROM v" for c in VISIT_NUMERICS)
    return f"""
WITH v AS ({CUSTOMER_VERSIONS_SQL}),
tot AS (SELECT brand, count(*) AS rows FROM v GROUP BY brand),
c AS (SELECT brand, variable, level, count(*) AS n FROM ({cats}) GROUP BY brand, variable, level),
nm AS (SELECT brand, variable, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS sd FROM ({nums}) GROUP BY brand, variable)
SELECT c.brand, c.variable, c.level, c.n, 100.0 * c.n / tot.rows AS pct, NULL::DOUBLE AS mean, NULL::DOUBLE AS sd
FROM c JOIN tot USING (brand)
UNION ALL
SELECT brand, variable, NULL AS level, n, NULL::DOUBLE AS pct, mean, sd FROM nm
"""


# Reference SQL (DuckDB): balance table of customer versions by brand.
VISIT_DEMOGRAPHICS_BALANCE_SQL = _balance_sql()

# Reference SQL (DuckDB): visits per week and level of each customer variable, with their share of the week.
CUSTOMER_MIX_SQL = f"""
WITH v AS (SELECT week, brand, gender, {", ".join(f"CASE WHEN {c} IN {levels} THEN {c} END AS {c}" for c, levels in DECLARED.items())}
           FROM store_visits),
l AS ({" UNION ALL ".join(f"SELECT week, '{c}' AS variable, {c} AS level FROM v" for c in MIX_VARIABLES)})
SELECT week, variable, level, count(*) AS visits, count(*) / sum(count(*)) OVER (PARTITION BY week, variable) AS share
FROM l GROUP BY week, variable, level
"""
