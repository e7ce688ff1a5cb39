"""Retail orders, returns and customers: the line model, KPIs, return rates and reports.

The raw order feed repeats some lines (copies share a ``row_id``), carries dates as
``M/D/YY`` text and dirty category labels; the customer master repeats some customers,
sometimes with conflicting attributes. Every job here starts from the same cleaned views:

* ``distinct_lines``     -- one row per ``row_id``;
* ``returned_order_ids`` -- distinct trimmed ids of returned orders;
* ``buyer_attributes``   -- one row per customer, an attribute null where its rows disagree;
* ``line_model``         -- typed, trimmed lines with a returned flag and customer attributes.

Joins are many-to-one on deduplicated keys, so no join can repeat or drop a line. The
two dimension tables are left to the planner: adaptive execution broadcasts them when
their runtime size is small and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_insights.functions.dates import month_start, parse_mdy
from spark_insights.functions.numeric import nan_to_null
from spark_insights.functions.strings import strip_space
from spark_insights.operators.aggregates import attach_scalars, table_overview
from spark_insights.operators.charts import histogram
from spark_insights.operators.joins import flag_matches
from spark_insights.operators.ordering import rank_rows
from spark_insights.operators.quantiles import box_outliers, box_stats, describe, quantiles
from spark_insights.operators.rows import facet_predicate, filter_date_range
from spark_insights.operators.sampling import sample_exact
from spark_insights.session import materialize, scratch_path
from spark_insights.sources.tables import read_table

BUYER_ATTRIBUTES = ("segment", "city", "state", "postal_code", "region")
BUYER_COLUMNS = ("segment", "country", "city", "state", "postal_code", "region")

LINE_MODEL_COLUMNS = (
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "product_id",
    "category", "sub_category", "product_name", "sales", "quantity", "discount", "profit",
    "returned", "segment", "city", "state", "postal_code", "region",
)


# --------------------------------------------------------------------------- cleaned views

def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``row_id``; rows sharing a row id are identical copies.

    Because copies are identical in every column, a plain ``distinct`` over a projection
    that keeps ``row_id`` gives the same rows as deduplicating by ``row_id``, and it plans
    as a hash aggregate; deduplicating by one key with string columns carried along
    would plan as a sort aggregate, sorting every line on both sides of the shuffle.
    """
    if "row_id" not in lines.columns:
        raise ValueError("distinct_lines needs the row_id column")
    return lines.distinct()


def returned_order_ids(returns: DataFrame) -> DataFrame:
    """Distinct trimmed order ids of the returns table, whatever its ``returned`` value says."""
    return returns.select(strip_space("order_id").alias("order_id")).where(F.col("order_id").isNotNull()).distinct()


def buyer_attributes(buyers: DataFrame, attrs: Sequence[str] = BUYER_ATTRIBUTES) -> DataFrame:
    """One row per customer_id with trimmed attributes; an attribute whose rows disagree is null.

    A null differs from any value, so one null row against a filled row gives null.
    """
    aggs = []
    for a in attrs:
        v = strip_space(a)
        agreed = (F.count(v) == F.count(F.lit(1))) & (F.min(v) == F.max(v))
        aggs.append(F.when(agreed, F.min(v)).alias(a))
    return buyers.groupBy("customer_id").agg(*aggs)


def typed_lines(lines: DataFrame) -> DataFrame:
    """Parse dates, trim labels and turn NaN into null, one row per row id."""
    return distinct_lines(lines).select(
        "row_id", "order_id",
        parse_mdy("order_date").alias("order_date"), parse_mdy("ship_date").alias("ship_date"),
        strip_space("ship_mode").alias("ship_mode"), "customer_id", "product_id",
        strip_space("category").alias("category"), strip_space("sub_category").alias("sub_category"),
        "product_name", nan_to_null("sales").alias("sales"), "quantity",
        nan_to_null("discount").alias("discount"), nan_to_null("profit").alias("profit"))


def line_model(lines: DataFrame, buyers: DataFrame, returns: DataFrame) -> DataFrame:
    """The line-grain model: typed lines, returned flag and customer attributes."""
    flagged = flag_matches(typed_lines(lines), strip_space("order_id"), returned_order_ids(returns), "returned")
    model = flagged.join(buyer_attributes(buyers), "customer_id", "left")
    return model.select(*LINE_MODEL_COLUMNS)


def load(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, data_dir, "order_lines"), read_table(spark, data_dir, "buyers"),
            read_table(spark, data_dir, "returned_orders"))


def model_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_model(*load(spark, data_dir))


# --------------------------------------------------------------------------- load job

def retail_line_model_load(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build the line model, write it as a table and write two exception reports.

    Writes ``line_model``, ``unparsed_order_dates`` and ``unknown_customers`` under
    ``output_dir`` (a fresh folder under the checkpoint root by default) and returns the
    model read back from the written table, so later steps start from stored data.
    """
    lines, buyers, returns = load(spark, data_dir)
    out = output_dir or scratch_path(spark, "retail_line_model")
    line_model(lines, buyers, returns).write.mode("errorifexists").parquet(f"{out}/line_model")
    order_date_quarantine_frame(lines).write.mode("errorifexists").parquet(f"{out}/unparsed_order_dates")
    unknown = distinct_lines(lines).join(buyers.select("customer_id").distinct(), "customer_id", "left_anti")
    unknown.select("row_id", "order_id", "customer_id").write.mode("errorifexists").parquet(f"{out}/unknown_customers")
    return spark.read.parquet(f"{out}/line_model")


def returns_flag_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct line with returned = 1 when its trimmed order id was returned."""
    lines, _, returns = load(spark, data_dir)
    base = distinct_lines(lines.select("row_id", "order_id"))
    return flag_matches(base, strip_space("order_id"), returned_order_ids(returns), "returned").select(
        "row_id", "order_id", "returned")


# --------------------------------------------------------------------------- order grain

def order_totals_frame(model: DataFrame) -> DataFrame:
    """One row per order: first non-null dimensions in row_id order, summed measures, max flag."""
    dims = ("customer_id", "segment", "region", "city", "state", "ship_mode", "order_date", "ship_date")
    first = [F.min_by(F.col(d), F.when(F.col(d).isNotNull(), F.col("row_id"))).alias(d) for d in dims]
    return model.groupBy("order_id").agg(
        *first,
        F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales"),
        F.coalesce(F.sum("profit"), F.lit(0.0)).alias("profit"),
        F.max("returned").cast("int").alias("returned"),
        F.count(F.lit(1)).alias("lines"))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_totals_frame(model_from(spark, data_dir))


# --------------------------------------------------------------------------- monthly sales

def dated_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Month and the named ``columns`` of distinct lines with a parsed order date.

    Columns are chosen before copies of a line are removed, so only these are read and shuffled.
    """
    clean = {"category": strip_space("category"), "sales": nan_to_null("sales")}
    return distinct_lines(lines.select("row_id", "order_date", *columns)).select(
        month_start(parse_mdy("order_date")).alias("month"), *(clean.get(c, F.col(c)).alias(c) for c in columns)).where(
        F.col("month").isNotNull())


def monthly_sales_frame(lines: DataFrame) -> DataFrame:
    return dated_lines(lines, "sales").groupBy("month").agg(
        F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales"), F.count(F.lit(1)).alias("lines"))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales and line count per calendar month of order date."""
    return monthly_sales_frame(read_table(spark, data_dir, "order_lines"))


def monthly_category_sales(spark: SparkSession, data_dir: str, start_month: str | None = None,
                           end_month: str | None = None) -> DataFrame:
    """Sales per (month, category), optionally within an inclusive month range."""
    d = dated_lines(read_table(spark, data_dir, "order_lines"), "category", "sales")
    if start_month is not None:
        d = d.where(F.col("month") >= month_start(F.lit(start_month).cast("date")))
    if end_month is not None:
        d = d.where(F.col("month") <= month_start(F.lit(end_month).cast("date")))
    return d.groupBy("month", "category").agg(
        F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales"), F.count(F.lit(1)).alias("lines"))


def monthly_category_sales_wide(spark: SparkSession, data_dir: str, categories: Sequence[str] | None = None) -> DataFrame:
    """One row per month, one zero-filled sales column per category.

    Spellings that differ only in case share the column of their title-case form, since a
    table can't have columns that differ only in case. The labels are found in the data (a
    small set) unless ``categories`` names them in title case.
    """
    long = monthly_category_sales(spark, data_dir).withColumn("category", F.initcap("category"))
    grouped = long.groupBy("month")
    pivoted = grouped.pivot("category", list(categories)) if categories is not None else grouped.pivot("category")
    return pivoted.agg(F.sum("sales")).fillna(0.0)


def holiday_season_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales tagged with their year's 1 October - 31 December span."""
    m = monthly_sales(spark, data_dir)
    year = F.year("month")
    return m.select(
        "month", "sales", year.alias("year"),
        F.make_date(year, F.lit(10), F.lit(1)).alias("span_start"),
        F.make_date(year, F.lit(12), F.lit(31)).alias("span_end"),
        (F.month("month") >= 10).alias("in_span"))


# --------------------------------------------------------------------------- return rates

def return_rate_frame(lines: DataFrame, returns: DataFrame, by: str = "category") -> DataFrame:
    """Order-level return rate per ``by`` value: each order counts once per value it has lines in.

    Line copies cannot change a distinct (value, order) pair, so the feed is reduced to
    those pairs first, before any join; the join then runs on far fewer rows.
    """
    pairs = lines.select(strip_space(by).alias(by), strip_space("order_id").alias("order_key")).distinct()
    flagged = flag_matches(pairs, F.col("order_key"), returned_order_ids(returns), "returned")
    return flagged.groupBy(by).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("returned").cast("long").alias("returned_orders")).withColumn(
        "return_rate", F.col("returned_orders") / F.col("orders"))


def return_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-level return rate per product category."""
    lines, _, returns = load(spark, data_dir)
    return return_rate_frame(lines.select("order_id", "category"), returns, "category")


def return_rate_drilldown(spark: SparkSession, data_dir: str, category: str = "Technology") -> DataFrame:
    """Order-level return rate per sub-category within one (trimmed, case-sensitive) category."""
    lines, _, returns = load(spark, data_dir)
    sub = lines.where(strip_space("category") == F.lit(category)).select("order_id", "sub_category")
    return return_rate_frame(sub, returns, "sub_category")


# --------------------------------------------------------------------------- dashboard

def dashboard_lines(model: DataFrame, start=None, end=None, segments=None, regions=None,
                    categories=None) -> DataFrame:
    """Lines kept by the dashboard's date range and facet selections.

    ``None`` means no filter on that facet; an empty list keeps nothing; a null attribute
    never matches a list.
    """
    kept = filter_date_range(model, "order_date", start, end) if (start is not None or end is not None) else model
    return kept.where(facet_predicate({"segment": segments, "region": regions, "category": categories}))


def kpis_frame(kept: DataFrame) -> DataFrame:
    """One row of headline figures over the kept lines."""
    per_order = kept.groupBy("order_id").agg(F.max("returned").alias("__ret"))
    order_part = per_order.agg(F.count(F.lit(1)).alias("orders"), F.avg("__ret").alias("return_rate"))
    line_part = kept.agg(F.coalesce(F.sum("sales"), F.lit(0.0)).alias("total_sales"),
                         F.coalesce(F.sum("profit"), F.lit(0.0)).alias("total_profit"))
    cust_part = kept.where(F.col("customer_id").isNotNull()).select("customer_id").distinct().agg(
        F.count(F.lit(1)).alias("customers"))
    out = attach_scalars(attach_scalars(line_part, cust_part), order_part)
    return out.select("total_sales", "total_profit", "customers", "orders", "return_rate")


def retail_dashboard_kpis(spark: SparkSession, data_dir: str, start=None, end=None, segments=None,
                          regions=None, categories=None) -> DataFrame:
    """Sales, profit, customers, orders and order-level return rate for a dashboard selection."""
    kept = dashboard_lines(model_from(spark, data_dir), start, end, segments, regions, categories)
    return kpis_frame(kept)


def dashboard_filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct segment, region and category options plus the order-date bounds."""
    model = model_from(spark, data_dir).select("segment", "region", "category", "order_date")
    facets = model.select(F.explode(F.array(
        F.struct(F.lit("segment").alias("facet"), F.col("segment").alias("value")),
        F.struct(F.lit("region").alias("facet"), F.col("region").alias("value")),
        F.struct(F.lit("category").alias("facet"), F.col("category").alias("value")))).alias("f")).select(
        "f.facet", "f.value").where(F.col("value").isNotNull()).distinct().withColumns(
        {"min_date": F.lit(None).cast("date"), "max_date": F.lit(None).cast("date")})
    dates = model.agg(F.min("order_date").alias("min_date"), F.max("order_date").alias("max_date")).select(
        F.lit("order_date").alias("facet"), F.lit(None).cast("string").alias("value"), "min_date", "max_date")
    return facets.unionByName(dates)


def filtered_lines_csv_export(spark: SparkSession, data_dir: str, output_dir: str | None = None, start=None,
                              end=None, segments=None, regions=None, categories=None) -> DataFrame:
    """Write the dashboard's kept lines as a CSV folder with a header and return the kept rows.

    Spark's file committer writes into a temporary attempt folder and only moves finished
    files into place on job commit, so a failed job leaves no partial CSV behind.
    """
    from spark_insights.sources.files import write_csv_table
    kept = dashboard_lines(model_from(spark, data_dir), start, end, segments, regions, categories)
    out = output_dir or scratch_path(spark, "filtered_lines_csv")
    write_csv_table(kept, out)
    return kept


# --------------------------------------------------------------------------- breakdowns

def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per customer region, ranked from highest (ties by region)."""
    model = model_from(spark, data_dir).where(F.col("region").isNotNull())
    agg = model.groupBy("region").agg(F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales"),
                                      F.count(F.lit(1)).alias("lines"))
    return rank_rows(agg, [F.col("sales").desc(), F.col("region")], "rank", consecutive=True)


def profit_by_segment(spark: SparkSession, data_dir: str, segment: str | None = None) -> DataFrame:
    """Total profit per customer segment, ranked; optionally just one named segment's row."""
    model = model_from(spark, data_dir).where(F.col("segment").isNotNull())
    agg = model.groupBy("segment").agg(F.coalesce(F.sum("profit"), F.lit(0.0)).alias("profit"),
                                       F.count(F.lit(1)).alias("lines"))
    ranked = rank_rows(agg, [F.col("profit").desc(), F.col("segment")], "rank", consecutive=True)
    return ranked.where(F.col("segment") == F.lit(segment)) if segment is not None else ranked


def average_order_value_frame(model: DataFrame, by: str, k: int = 10, only: str | None = None) -> DataFrame:
    """Sales summed per (order, city, state), then averaged per ``by``; top ``k`` or one value."""
    orders = model.where(F.col("city").isNotNull() & F.col("state").isNotNull()).groupBy(
        "order_id", "city", "state").agg(F.coalesce(F.sum("sales"), F.lit(0.0)).alias("__sales"))
    per = orders.groupBy(by).agg(F.count(F.lit(1)).alias("orders"), F.avg("__sales").alias("average_order_value"))
    ranked = rank_rows(per, [F.col("average_order_value").desc(), F.col(by)], "rank", consecutive=True)
    if only is not None:
        return ranked.where(F.col(by) == F.lit(only))
    return ranked.where(F.col("rank") <= k)


def average_order_value_by_city(spark: SparkSession, data_dir: str, city: str | None = None, k: int = 10) -> DataFrame:
    """Average order value per city name (same-named cities of different states merged)."""
    return average_order_value_frame(model_from(spark, data_dir), "city", k, city).select(
        "city", "orders", "average_order_value", "rank")


def average_order_value_by_state(spark: SparkSession, data_dir: str, state: str | None = None, k: int = 10) -> DataFrame:
    """Average order value per state."""
    return average_order_value_frame(model_from(spark, data_dir), "state", k, state).select(
        "state", "orders", "average_order_value", "rank")


def top_subcategories_by_sales(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """Total sales per trimmed sub-category, the ``k`` largest, ranked."""
    lines = distinct_lines(read_table(spark, data_dir, "order_lines").select("row_id", "sub_category", "sales")).select(
        strip_space("sub_category").alias("sub_category"), nan_to_null("sales").alias("sales"))
    agg = lines.groupBy("sub_category").agg(F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales"))
    ranked = rank_rows(agg, [F.col("sales").desc(), F.col("sub_category")], "rank", consecutive=True)
    return ranked.where(F.col("rank") <= k)


# --------------------------------------------------------------------------- distributions

def line_sales(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Non-null, non-NaN sales of distinct lines, with the named ``columns``."""
    lines = distinct_lines(read_table(spark, data_dir, "order_lines").select("row_id", "sales", *columns))
    clean = {"category": strip_space("category"), "profit": nan_to_null("profit")}
    return lines.select("row_id", nan_to_null("sales").alias("sales"),
                        *(clean.get(c, F.col(c)).alias(c) for c in columns)).where(F.col("sales").isNotNull())


def sales_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of line sales, empty bins included."""
    return histogram(line_sales(spark, data_dir), "sales", bins)


def sales_box_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of line sales per trimmed category.

    Quartiles, whiskers and outlier counts are separate passes over the deduplicated
    values, so those are stored once instead of re-running the deduplicating shuffle.
    """
    values = materialize(line_sales(spark, data_dir, "category").select("category", "sales"))
    return box_stats(values, "sales", ["category"])


def sales_outliers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose sales lie beyond their category's whiskers."""
    out = box_outliers(materialize(line_sales(spark, data_dir, "order_id", "category")), "sales", ["category"])
    return out.select("row_id", "order_id", "category", "sales", "lower", "upper")


def approx_sales_quartiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Sketch-based quartiles per category: rank error about ``1 / accuracy`` of n, one pass."""
    s = line_sales(spark, data_dir, "category")
    q = F.percentile_approx("sales", [0.25, 0.5, 0.75], accuracy)
    return s.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "category", "n", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"), F.col("__q")[2].alias("q3"))


def approx_monthly_customers(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct customers per month (relative SD ``rsd``) and exact distinct lines."""
    d = dated_lines(read_table(spark, data_dir, "order_lines"), "customer_id")
    return d.groupBy("month").agg(
        F.greatest(F.approx_count_distinct("customer_id", rsd), F.lit(1)).cast("long").alias("customers"),
        F.count(F.lit(1)).alias("lines"))


def line_measures_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics of sales, quantity, discount and profit over distinct lines."""
    measures = ("sales", "quantity", "discount", "profit")
    lines = distinct_lines(read_table(spark, data_dir, "order_lines").select("row_id", *measures))
    long = lines.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("variable"), F.col(m).cast("double").alias("x")) for m in measures])).alias("v")).select(
        "v.variable", "v.x")
    return describe(materialize(long), "x", ["variable"])


def sales_profit_scatter(spark: SparkSession, data_dir: str, max_rows: int | None = None, seed: int = 22) -> DataFrame:
    """Sales against profit per line, coloured by category; optionally an exact seeded sample."""
    s = line_sales(spark, data_dir, "order_id", "customer_id", "category", "profit").where(F.col("profit").isNotNull()).select(
        "row_id", "order_id", "customer_id", "category", "sales", "profit")
    return sample_exact(s, max_rows, "row_id", seed) if max_rows is not None else s


# --------------------------------------------------------------------------- data quality

def order_date_quarantine_frame(lines: DataFrame) -> DataFrame:
    """Distinct lines whose order date is missing or not a valid M/D/YY date, with the reason."""
    d = distinct_lines(lines.select("row_id", "order_id", "order_date")).withColumnRenamed(
        "order_date", "raw_order_date")
    bad = d.where(parse_mdy("raw_order_date").isNull())
    trimmed = strip_space("raw_order_date")
    reason = F.when(F.col("raw_order_date").isNull() | (trimmed == "") | (F.upper(trimmed) == "NULL"),
                    "missing").otherwise("unparsed")
    return bad.withColumn("reason", reason)


def order_date_quarantine(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Lines whose order date is missing or does not parse; written to their own table.

    The other lines pass on unchanged under ``output_dir/clean_lines``.
    """
    lines = read_table(spark, data_dir, "order_lines")
    out = output_dir or scratch_path(spark, "order_date_quarantine")
    q = order_date_quarantine_frame(lines)
    q.write.mode("errorifexists").parquet(f"{out}/quarantine")
    distinct_lines(lines).where(parse_mdy("order_date").isNotNull()).write.mode("errorifexists").parquet(
        f"{out}/clean_lines")
    return spark.read.parquet(f"{out}/quarantine")


def order_lines_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and each stored column's type."""
    return table_overview(read_table(spark, data_dir, "order_lines"))


def order_line_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the raw feed: type, missing and distinct counts, numeric summaries."""
    raw = read_table(spark, data_dir, "order_lines")
    return profile_columns(raw)


def profile_columns(df: DataFrame) -> DataFrame:
    """Column profile over every stored row: missing (null or NaN), distinct, numeric summaries.

    Values are unpivoted into one long column per type so that all distinct counts run as
    one grouped aggregation instead of one distinct pass per column.
    """
    from pyspark.sql import types as T
    fields = [(i + 1, f) for i, f in enumerate(df.schema.fields)]
    numeric = [(i, f) for i, f in fields if isinstance(f.dataType, T.NumericType)]
    text = [(i, f) for i, f in fields if not isinstance(f.dataType, T.NumericType)]
    parts = []
    if numeric:
        long_num = df.select(F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("column"), nan_to_null(F.col(f"`{f.name}`").cast("double")).alias("x"))
            for _, f in numeric])).alias("v")).select("v.column", "v.x")
        stats = long_num.groupBy("column").agg(
            F.count(F.lit(1)).alias("__rows"), F.count("x").alias("__present"),
            F.count_distinct("x").alias("distinct"), F.min("x").alias("min"), F.max("x").alias("max"),
            F.avg("x").alias("mean"), F.stddev_samp("x").alias("sd"))
        med = quantiles(long_num, "x", ["column"], [0.5], ["median"], with_n=False)
        parts.append(stats.join(med, "column", "left").select(
            "column", (F.col("__rows") - F.col("__present")).alias("missing"), "distinct", "min", "max", "mean",
            "median", "sd"))
    if text:
        long_txt = df.select(F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("column"), F.col(f"`{f.name}`").cast("string").alias("s"))
            for _, f in text])).alias("v")).select("v.column", "v.s")
        stats = long_txt.groupBy("column").agg(
            (F.count(F.lit(1)) - F.count("s")).alias("missing"), F.count_distinct("s").alias("distinct"))
        parts.append(stats.select("column", "missing", "distinct", *[
            F.lit(None).cast("double").alias(c) for c in ("min", "max", "mean", "median", "sd")]))
    out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    meta = df.sparkSession.createDataFrame([(f.name, i, f.dataType.simpleString()) for i, f in fields],
                                           "column string, position int, type string")
    return F.broadcast(meta).join(out, "column", "left").select(
        "column", "position", "type", F.coalesce("missing", F.lit(0)).cast("long").alias("missing"),
        F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"), "min", "max", "mean", "median", "sd")


def buyer_conflicts_frame(buyers: DataFrame) -> DataFrame:
    """Customers with more than one master row: rows, distinct versions, conflicting columns."""
    cols = list(BUYER_COLUMNS)
    agreed = {c: (F.count(F.col(c)) == F.count(F.lit(1))) & (F.min(c) == F.max(c)) | (F.count(F.col(c)) == 0)
              for c in cols}
    grouped = buyers.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*cols)).alias("__struct_versions"),
        *[F.coalesce(agreed[c], F.lit(False)).alias(f"__same_{c}") for c in cols])
    conflicting = F.filter(F.array(*[F.when(~F.col(f"__same_{c}"), F.lit(c)) for c in sorted(cols)]),
                           lambda x: x.isNotNull())
    versions = buyers.select("customer_id", *cols).distinct().groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("versions"))
    return grouped.where(F.col("rows") > 1).join(versions, "customer_id").select(
        "customer_id", "rows", "versions", conflicting.alias("conflicting"))


def buyer_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose master rows repeat or disagree."""
    return buyer_conflicts_frame(read_table(spark, data_dir, "buyers"))


def retail_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of key and join checks before analysis."""
    lines, buyers, returns = load(spark, data_dir)
    dl = distinct_lines(lines.select("row_id", "customer_id", "order_id"))
    line_counts = dl.agg(F.count(F.lit(1)).alias("lines"))
    line_customers = dl.select("customer_id").where(F.col("customer_id").isNotNull()).distinct().agg(
        F.count(F.lit(1)).alias("line_customers"))
    orders = dl.select("order_id").where(F.col("order_id").isNotNull()).distinct().agg(F.count(F.lit(1)).alias("orders"))
    per_buyer = buyers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("__k"))
    buyer_part = per_buyer.agg(
        F.coalesce(F.sum("__k"), F.lit(0)).cast("long").alias("buyer_rows"),
        F.count("customer_id").alias("buyer_customers"),
        F.count(F.when(F.col("__k") > 1, 1)).alias("repeated_buyers"))
    joined = dl.join(per_buyer.where(F.col("customer_id").isNotNull()), "customer_id", "left").agg(
        F.count(F.when(F.col("__k").isNull(), 1)).alias("orphan_lines"),
        F.coalesce(F.sum(F.coalesce(F.col("__k"), F.lit(1))), F.lit(0)).cast("long").alias("joined_rows"))
    rid = returned_order_ids(returns)
    line_orders = dl.select(strip_space("order_id").alias("order_id")).distinct()
    ret_part = rid.join(line_orders.withColumn("__hit", F.lit(1)), "order_id", "left").agg(
        F.count(F.lit(1)).alias("return_ids"), F.count(F.when(F.col("__hit").isNull(), 1)).alias("unmatched_returns"))
    out = line_counts
    for part in (line_customers, orders, buyer_part, joined, ret_part):
        out = attach_scalars(out, part)
    return out.select(*[F.col(c).cast("long").alias(c) for c in (
        "lines", "line_customers", "orders", "buyer_rows", "buyer_customers", "repeated_buyers", "orphan_lines",
        "joined_rows", "return_ids", "unmatched_returns")])


# --------------------------------------------------------------------------- end-to-end reports

def retail_batch_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The batch analysis end to end; every report is written under ``output_dir``.

    The line model is written once and every report reads it back, so the raw feed is
    parsed and joined a single time. Returns an index of the written reports with their
    row counts.
    """
    out = output_dir or scratch_path(spark, "retail_batch_report")
    lines, buyers, returns = load(spark, data_dir)
    line_model(lines, buyers, returns).write.parquet(f"{out}/line_model")
    model = spark.read.parquet(f"{out}/line_model")
    reports = {
        "integrity": retail_integrity_report(spark, data_dir),
        "monthly_sales": monthly_sales_frame(lines),
        "monthly_category_sales": monthly_category_sales(spark, data_dir),
        "return_rate_by_category": return_rate_frame(lines.select("order_id", "category"), returns, "category"),
        "sales_by_region": rank_rows(model.where(F.col("region").isNotNull()).groupBy("region").agg(
            F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales")), [F.col("sales").desc(), F.col("region")],
            consecutive=True),
        "profit_by_segment": rank_rows(model.where(F.col("segment").isNotNull()).groupBy("segment").agg(
            F.coalesce(F.sum("profit"), F.lit(0.0)).alias("profit")), [F.col("profit").desc(), F.col("segment")],
            consecutive=True),
        "average_order_value_by_city": average_order_value_frame(model, "city"),
        "average_order_value_by_state": average_order_value_frame(model, "state"),
    }
    return _write_reports(spark, reports, out)


def retail_dashboard_refresh(spark: SparkSession, data_dir: str, output_dir: str | None = None, start=None,
                             end=None, segments=None, regions=None, categories=None) -> DataFrame:
    """One dashboard request end to end over stored, filtered lines.

    The kept lines are written once; KPIs, monthly trend, category returns, region sales,
    histogram, box plot, profile and the CSV export are all computed from that table.
    """
    from spark_insights.sources.files import write_csv_table
    out = output_dir or scratch_path(spark, "retail_dashboard_refresh")
    kept = dashboard_lines(model_from(spark, data_dir), start, end, segments, regions, categories)
    kept.write.parquet(f"{out}/kept_lines")
    f = spark.read.parquet(f"{out}/kept_lines")
    per_cat = f.groupBy("category", "order_id").agg(F.max("returned").alias("__r")).groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("__r").cast("long").alias("returned_orders")).withColumn(
        "return_rate", F.col("returned_orders") / F.col("orders"))
    sales = f.where(F.col("sales").isNotNull())
    reports = {
        "kpis": kpis_frame(f),
        "monthly_sales": f.where(F.col("order_date").isNotNull()).groupBy(month_start("order_date").alias("month")).agg(
            F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales")),
        "return_rate_by_category": per_cat,
        "sales_by_region": f.where(F.col("region").isNotNull()).groupBy("region").agg(
            F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales")),
        "sales_histogram": histogram(sales, "sales", 30),
        "sales_box_by_category": box_stats(sales, "sales", ["category"]),
        "profile": profile_columns(f),
    }
    write_csv_table(f, f"{out}/export_csv")
    return _write_reports(spark, reports, out)


def _write_reports(spark: SparkSession, reports: dict[str, DataFrame], out: str) -> DataFrame:
    rows = []
    for name, df in reports.items():
        path = f"{out}/{name}"
        df.write.parquet(path)
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "report string, path string, rows long")


# Reference SQL (DuckDB) for the flagship return-rate query, over the raw tables as views.
RETURN_RATE_BY_CATEGORY_SQL = r"""
WITH pairs AS (
  SELECT DISTINCT regexp_replace(category, '^\s+|\s+$', '', 'g') AS category,
                  regexp_replace(order_id, '^\s+|\s+$', '', 'g') AS order_key
  FROM order_lines
), ret AS (
  SELECT DISTINCT regexp_replace(order_id, '^\s+|\s+$', '', 'g') AS order_key FROM returned_orders
)
SELECT p.category, count(*) AS orders,
       CAST(count(r.order_key) AS BIGINT) AS returned_orders,
       count(r.order_key) / count(*) AS return_rate
FROM pairs p LEFT JOIN ret r ON p.order_key = r.order_key
GROUP BY p.category
"""

# Reference SQL (DuckDB) for monthly sales over distinct, date-parsed lines.
MONTHLY_SALES_SQL = r"""
WITH l AS (
  SELECT DISTINCT ON (row_id) row_id, order_date, CASE WHEN CAST(sales AS VARCHAR) = 'nan' THEN NULL ELSE sales END AS sales
  FROM order_lines
), d AS (
  SELECT date_trunc('month', CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')
                     THEN try_strptime(order_date, '%m/%d/%y') END)::DATE AS month, sales FROM l
)
SELECT month, coalesce(sum(sales), 0.0) AS sales, count(*) AS lines FROM d WHERE month IS NOT NULL GROUP BY month
"""

# Reference SQL (DuckDB) for the order-date quarantine.
ORDER_DATE_QUARANTINE_SQL = r"""
WITH l AS (SELECT DISTINCT ON (row_id) row_id, order_id, order_date FROM order_lines)
SELECT row_id, order_id, order_date AS raw_order_date,
       CASE WHEN order_date IS NULL OR regexp_replace(order_date, '^\s+|\s+$', '', 'g') = ''
                 OR upper(regexp_replace(order_date, '^\s+|\s+$', '', 'g')) = 'NULL' THEN 'missing'
            ELSE 'unparsed' END AS reason
FROM l
WHERE NOT coalesce(regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')
                   AND try_strptime(order_date, '%m/%d/%y') IS NOT NULL, false)
"""

# Reference SQL (DuckDB) for the returned flag per distinct line.
RETURNS_FLAG_LINES_SQL = r"""
WITH l AS (SELECT DISTINCT ON (row_id) row_id, order_id FROM order_lines),
r AS (SELECT DISTINCT regexp_replace(order_id, '^\s+|\s+$', '', 'g') AS k FROM returned_orders)
SELECT l.row_id, l.order_id, CAST(CASE WHEN r.k IS NULL THEN 0 ELSE 1 END AS INTEGER) AS returned
FROM l LEFT JOIN r ON regexp_replace(l.order_id, '^\s+|\s+$', '', 'g') = r.k
"""

# Reference SQL (DuckDB) for the top sub-categories by sales.
TOP_SUBCATEGORIES_BY_SALES_SQL = r"""
WITH l AS (
  SELECT DISTINCT ON (row_id) regexp_replace(sub_category, '^\s+|\s+$', '', 'g') AS sub_category,
         CASE WHEN CAST(sales AS VARCHAR) = 'nan' THEN NULL ELSE sales END AS sales
  FROM order_lines
), a AS (SELECT sub_category, coalesce(sum(sales), 0.0) AS sales FROM l GROUP BY sub_category)
SELECT sub_category, sales, CAST(row_number() OVER (ORDER BY sales DESC, sub_category) AS INTEGER) AS rank
FROM a QUALIFY rank <= 25
"""


def _trim_sql(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _mdy_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}}') "
            f"THEN CAST(try_strptime({c}, '%m/%d/%y') AS DATE) END")


def _agreed_sql(c: str) -> str:
    t = _trim_sql(c)
    return f"CASE WHEN count({t}) = count(*) AND min({t}) = max({t}) THEN min({t}) END AS {c}"


# Reference SQL (DuckDB): the line model as common table expressions, ending in ``model``.
# NaN is recognised through its text form: DuckDB folds numeric NaN tests on Parquet
# columns away using the column statistics.
LINE_MODEL_CTE_SQL = f"""
WITH l AS (SELECT DISTINCT ON (row_id) * FROM order_lines),
ret AS (SELECT DISTINCT {_trim_sql('order_id')} AS k FROM returned_orders WHERE order_id IS NOT NULL),
b AS (SELECT customer_id, {', '.join(_agreed_sql(c) for c in BUYER_ATTRIBUTES)} FROM buyers GROUP BY customer_id),
model AS (
  SELECT l.row_id, l.order_id, {_mdy_sql('l.order_date')} AS order_date, {_mdy_sql('l.ship_date')} AS ship_date,
         {_trim_sql('l.ship_mode')} AS ship_mode, l.customer_id, l.product_id, {_trim_sql('l.category')} AS category,
         {_trim_sql('l.sub_category')} AS sub_category, l.product_name,
         CASE WHEN CAST(l.sales AS VARCHAR) = 'nan' THEN NULL ELSE l.sales END AS sales, l.quantity,
         CASE WHEN CAST(l.discount AS VARCHAR) = 'nan' THEN NULL ELSE l.discount END AS discount,
         CASE WHEN CAST(l.profit AS VARCHAR) = 'nan' THEN NULL ELSE l.profit END AS profit,
         CAST(CASE WHEN ret.k IS NULL THEN 0 ELSE 1 END AS INTEGER) AS returned,
         b.segment, b.city, b.state, b.postal_code, b.region
  FROM l LEFT JOIN ret ON {_trim_sql('l.order_id')} = ret.k LEFT JOIN b ON l.customer_id = b.customer_id)
"""

# Reference SQL (DuckDB): the line model itself.
LINE_MODEL_SQL = LINE_MODEL_CTE_SQL + "SELECT * FROM model"

# Reference SQL (DuckDB): sales per region, ranked.
SALES_BY_REGION_SQL = LINE_MODEL_CTE_SQL + """
, a AS (SELECT region, coalesce(sum(sales), 0.0) AS sales, count(*) AS lines FROM model
        WHERE region IS NOT NULL GROUP BY region)
SELECT region, sales, lines, CAST(row_number() OVER (ORDER BY sales DESC, region) AS INTEGER) AS rank FROM a
"""

# Reference SQL (DuckDB): profit per segment, ranked.
PROFIT_BY_SEGMENT_SQL = LINE_MODEL_CTE_SQL + """
, a AS (SELECT segment, coalesce(sum(profit), 0.0) AS profit, count(*) AS lines FROM model
        WHERE segment IS NOT NULL GROUP BY segment)
SELECT segment, profit, lines, CAST(row_number() OVER (ORDER BY profit DESC, segment) AS INTEGER) AS rank FROM a
"""


def _aov_sql(by: str) -> str:
    return LINE_MODEL_CTE_SQL + f"""
, o AS (SELECT order_id, city, state, coalesce(sum(sales), 0.0) AS s FROM model
        WHERE city IS NOT NULL AND state IS NOT NULL GROUP BY order_id, city, state),
a AS (SELECT {by}, count(*) AS orders, avg(s) AS average_order_value FROM o GROUP BY {by})
SELECT {by}, orders, average_order_value,
       CAST(row_number() OVER (ORDER BY average_order_value DESC, {by}) AS INTEGER) AS rank
FROM a QUALIFY rank <= 10
"""


# Reference SQL (DuckDB): average order value, top 10 cities and states.
AVERAGE_ORDER_VALUE_BY_CITY_SQL = _aov_sql("city")
AVERAGE_ORDER_VALUE_BY_STATE_SQL = _aov_sql("state")

# Reference SQL (DuckDB): one row per order.
ORDER_TOTALS_SQL = LINE_MODEL_CTE_SQL + """
SELECT order_id,
  arg_min(customer_id, row_id) FILTER (WHERE customer_id IS NOT NULL) AS customer_id,
  arg_min(segment, row_id) FILTER (WHERE segment IS NOT NULL) AS segment,
  arg_min(region, row_id) FILTER (WHERE region IS NOT NULL) AS region,
  arg_min(city, row_id) FILTER (WHERE city IS NOT NULL) AS city,
  arg_min(state, row_id) FILTER (WHERE state IS NOT NULL) AS state,
  arg_min(ship_mode, row_id) FILTER (WHERE ship_mode IS NOT NULL) AS ship_mode,
  arg_min(order_date, row_id) FILTER (WHERE order_date IS NOT NULL) AS order_date,
  arg_min(ship_date, row_id) FILTER (WHERE ship_date IS NOT NULL) AS ship_date,
  coalesce(sum(sales), 0.0) AS sales, coalesce(sum(profit), 0.0) AS profit,
  CAST(max(returned) AS INTEGER) AS returned, count(*) AS lines
FROM model GROUP BY order_id
"""

# Reference SQL (DuckDB): dashboard KPIs with no selection.
RETAIL_DASHBOARD_KPIS_SQL = LINE_MODEL_CTE_SQL + """
, o AS (SELECT order_id, max(returned) AS r FROM model GROUP BY order_id)
SELECT (SELECT coalesce(sum(sales), 0.0) FROM model) AS total_sales,
       (SELECT coalesce(sum(profit), 0.0) FROM model) AS total_profit,
       (SELECT count(DISTINCT customer_id) FROM model) AS customers,
       (SELECT count(*) FROM o) AS orders,
       (SELECT avg(r) FROM o) AS return_rate
"""

# Reference SQL (DuckDB): sales per month and trimmed category.
MONTHLY_CATEGORY_SALES_SQL = r"""
WITH l AS (SELECT DISTINCT ON (row_id) * FROM order_lines),
d AS (SELECT date_trunc('month', CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')
                 THEN try_strptime(order_date, '%m/%d/%y') END)::DATE AS month,
             regexp_replace(category, '^\s+|\s+$', '', 'g') AS category,
             CASE WHEN CAST(sales AS VARCHAR) = 'nan' THEN NULL ELSE sales END AS sales FROM l)
SELECT month, category, coalesce(sum(sales), 0.0) AS sales, count(*) AS lines FROM d
WHERE month IS NOT NULL GROUP BY month, category
"""

# Reference SQL (DuckDB): order-level return rate per sub-category of 'Technology'.
RETURN_RATE_DRILLDOWN_SQL = r"""
WITH pairs AS (
  SELECT DISTINCT regexp_replace(sub_category, '^\s+|\s+$', '', 'g') AS sub_category,
                  regexp_replace(order_id, '^\s+|\s+$', '', 'g') AS k
  FROM order_lines WHERE regexp_replace(category, '^\s+|\s+$', '', 'g') = 'Technology'
), ret AS (SELECT DISTINCT regexp_replace(order_id, '^\s+|\s+$', '', 'g') AS k FROM returned_orders)
SELECT p.sub_category, count(*) AS orders, CAST(count(r.k) AS BIGINT) AS returned_orders,
       count(r.k) / count(*) AS return_rate
FROM pairs p LEFT JOIN ret r ON p.k = r.k GROUP BY p.sub_category
"""

# Reference SQL (DuckDB): 30-bin histogram of line sales.
SALES_HISTOGRAM_SQL = r"""
WITH v AS (SELECT DISTINCT ON (row_id) row_id, sales FROM order_lines),
x AS (SELECT sales AS x FROM v WHERE sales IS NOT NULL AND CAST(sales AS VARCHAR) != 'nan'),
s AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 30.0 AS w FROM x),
b AS (SELECT CAST(least(floor((x - lo) / w) + 1, 30) AS INTEGER) AS bin FROM x, s),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM s, range(1, 31) g(bin) LEFT JOIN c ON c.bin = g.bin
"""


# --------------------------------------------------------------------------- added reports

def monthly_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-level return rate per month of order date.

    An order counts once in each month in which it has lines with a parsed order date;
    returned orders are those whose trimmed id appears in the returns table.
    """
    lines, _, returns = load(spark, data_dir)
    pairs = lines.select(month_start(parse_mdy("order_date")).alias("month"),
                         strip_space("order_id").alias("order_key")).where(F.col("month").isNotNull()).distinct()
    flagged = flag_matches(pairs, F.col("order_key"), returned_order_ids(returns), "returned")
    return flagged.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("returned").cast("long").alias("returned_orders")).withColumn(
        "return_rate", F.col("returned_orders") / F.col("orders"))


def ship_delay_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from order to shipment per trimmed ship mode, with lines shipped before their order.

    Over distinct lines with both dates parsed: lines, mean and median delay in days, and
    early_lines, the lines whose ship date precedes the order date (a data-quality signal).
    """
    lines = distinct_lines(read_table(spark, data_dir, "order_lines").select(
        "row_id", "ship_mode", "order_date", "ship_date"))
    d = lines.select(strip_space("ship_mode").alias("ship_mode"),
                     F.datediff(parse_mdy("ship_date"), parse_mdy("order_date")).alias("delay")).where(
        F.col("delay").isNotNull())
    agg = d.groupBy("ship_mode").agg(F.count(F.lit(1)).alias("lines"), F.avg("delay").alias("mean_delay"),
                                     F.count(F.when(F.col("delay") < 0, 1)).alias("early_lines"))
    med = quantiles(d, "delay", ["ship_mode"], [0.5], ["median_delay"], with_n=False)
    return agg.join(med, agg["ship_mode"].eqNullSafe(med["ship_mode"]), "left").select(
        agg["ship_mode"], "lines", "mean_delay", "median_delay", "early_lines")


# Reference SQL (DuckDB): order-level return rate per order month.
MONTHLY_RETURN_RATE_SQL = f"""
WITH pairs AS (SELECT DISTINCT date_trunc('month', {_mdy_sql('order_date')})::DATE AS month,
                      {_trim_sql('order_id')} AS k FROM order_lines),
ret AS (SELECT DISTINCT {_trim_sql('order_id')} AS k FROM returned_orders)
SELECT month, count(*) AS orders, CAST(count(r.k) AS BIGINT) AS returned_orders, count(r.k) / count(*) AS return_rate
FROM pairs p LEFT JOIN ret r USING (k) WHERE month IS NOT NULL GROUP BY month
"""


def describe_sql(base: str, group: str) -> str:
    """Reference SQL (DuckDB) for the descriptive statistics of ``base(<group>, x)``, per group."""
    return f"""
WITH base AS ({base}),
b AS (SELECT {group} AS g, x FROM base WHERE x IS NOT NULL),
s1 AS (SELECT g, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS sd, median(x) AS med, min(x) AS mn, max(x) AS mx
       FROM b GROUP BY g),
s2 AS (SELECT b.g, avg(power(x - mean, 2)) AS m2, avg(power(x - mean, 3)) AS m3, avg(power(x - mean, 4)) AS m4,
              median(abs(x - med)) AS mad0 FROM b JOIN s1 USING (g) GROUP BY b.g),
o AS (SELECT g, x, row_number() OVER (PARTITION BY g ORDER BY x) AS rn, count(*) OVER (PARTITION BY g) AS n FROM b),
tr AS (SELECT g, avg(x) AS trimmed FROM o WHERE rn > floor(0.1 * n) AND rn <= n - floor(0.1 * n) GROUP BY g)
SELECT g AS {group}, n, mean, sd, med AS median, trimmed, 1.4826 * mad0 AS mad, mn AS min, mx AS max, mx - mn AS range,
       CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) * power((n - 1) / n, 1.5) END AS skew,
       CASE WHEN m2 > 0 THEN m4 / (m2 * m2) * power((n - 1) / n, 2) - 3 END AS kurtosis,
       sd / sqrt(n) AS se
FROM s1 JOIN s2 USING (g) JOIN tr USING (g)
"""


def box_sql(base: str, group: str) -> str:
    """Reference SQL (DuckDB) for box statistics of ``base(<group>, x)``, per group."""
    return f"""
WITH base AS ({base}),
b AS (SELECT {group} AS g, x FROM base WHERE x IS NOT NULL),
q AS (SELECT g, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM b GROUP BY g),
w AS (SELECT b.g, min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lo, max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS hi
      FROM b JOIN q USING (g) GROUP BY b.g),
f AS (SELECT q.*, least(lo, q1) AS lower, greatest(hi, q3) AS upper FROM q JOIN w USING (g)),
c AS (SELECT b.g, count(*) FILTER (WHERE x < lower OR x > upper) AS outliers FROM b JOIN f USING (g) GROUP BY b.g)
SELECT g AS {group}, n, q1, median, q3, lower, upper, outliers FROM f JOIN c USING (g)
"""


_DISTINCT_LINES_SQL = "SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY row_id) = 1"


def _nan_null(c: str) -> str:
    return f"CASE WHEN CAST({c} AS VARCHAR) = 'nan' THEN NULL ELSE CAST({c} AS DOUBLE) END"


# Reference SQL (DuckDB): descriptive statistics of the line measures.
LINE_MEASURES_DESCRIBE_SQL = describe_sql(" UNION ALL ".join(
    f"SELECT '{m}' AS variable, {_nan_null(m)} AS x FROM ({_DISTINCT_LINES_SQL})"
    for m in ("sales", "quantity", "discount", "profit")), "variable")

# Reference SQL (DuckDB): box statistics of line sales per trimmed category.
SALES_BOX_BY_CATEGORY_SQL = box_sql(
    f"SELECT {_trim_sql('category')} AS category, {_nan_null('sales')} AS x FROM ({_DISTINCT_LINES_SQL})", "category")


# Reference SQL (DuckDB): monthly sales tagged with their year's October-December span.
HOLIDAY_SEASON_MONTHS_SQL = f"""
WITH m AS ({MONTHLY_SALES_SQL})
SELECT month, sales, CAST(year(month) AS INTEGER) AS year, make_date(year(month), 10, 1) AS span_start,
       make_date(year(month), 12, 31) AS span_end, month(month) >= 10 AS in_span
FROM m
"""

# Reference SQL (DuckDB): the dashboard's filter options and date bounds.
DASHBOARD_FILTER_DOMAINS_SQL = LINE_MODEL_CTE_SQL + """
SELECT DISTINCT 'segment' AS facet, segment AS value, NULL::DATE AS min_date, NULL::DATE AS max_date
FROM model WHERE segment IS NOT NULL
UNION ALL SELECT DISTINCT 'region', region, NULL::DATE, NULL::DATE FROM model WHERE region IS NOT NULL
UNION ALL SELECT DISTINCT 'category', category, NULL::DATE, NULL::DATE FROM model WHERE category IS NOT NULL
UNION ALL SELECT 'order_date', NULL, min(order_date), max(order_date) FROM model
"""

# Reference SQL (DuckDB): key and join checks.
RETAIL_INTEGRITY_REPORT_SQL = f"""
WITH l AS ({_DISTINCT_LINES_SQL}),
k AS (SELECT customer_id, count(*) AS k FROM buyers GROUP BY customer_id),
ret AS (SELECT DISTINCT {_trim_sql('order_id')} AS r FROM returned_orders)
SELECT (SELECT count(*) FROM l) AS lines,
       (SELECT count(DISTINCT customer_id) FROM l) AS line_customers,
       (SELECT count(DISTINCT order_id) FROM l) AS orders,
       (SELECT count(*) FROM buyers) AS buyer_rows,
       (SELECT count(DISTINCT customer_id) FROM buyers) AS buyer_customers,
       (SELECT count(*) FROM k WHERE k > 1) AS repeated_buyers,
       (SELECT count(*) FROM l LEFT JOIN k USING (customer_id) WHERE k.k IS NULL) AS orphan_lines,
       (SELECT CAST(sum(coalesce(k.k, 1)) AS BIGINT) FROM l LEFT JOIN k USING (customer_id)) AS joined_rows,
       (SELECT count(*) FROM ret) AS return_ids,
       (SELECT count(*) FROM ret WHERE r NOT IN (SELECT {_trim_sql('order_id')} FROM l)) AS unmatched_returns
"""

# Reference SQL (DuckDB): lines beyond their category's whiskers.
SALES_OUTLIERS_BY_CATEGORY_SQL = f"""
WITH f AS ({box_sql(f"SELECT {_trim_sql('category')} AS category, {_nan_null('sales')} AS x FROM ({_DISTINCT_LINES_SQL})",
                    "category")}),
l AS (SELECT row_id, order_id, {_trim_sql('category')} AS category, {_nan_null('sales')} AS sales FROM ({_DISTINCT_LINES_SQL}))
SELECT l.row_id, l.order_id, l.category, l.sales, f.lower, f.upper FROM l JOIN f USING (category)
WHERE l.sales < f.lower OR l.sales > f.upper
"""
