"""How customers buy: products that share an order, and customers who come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_insights.functions.dates import month_start, parse_mdy
from spark_insights.operators.aggregates import attach_scalars
from spark_insights.operators.joins import bounded_broadcast
from spark_insights.session import materialize
from spark_insights.sources.tables import read_table


def product_pairs(lines: DataFrame) -> DataFrame:
    """Every unordered pair of products that share an order, with how often and the lift over chance.

    Pairs form inside each order's own list of products, so no join meets a product that is in most
    orders. Such a product is only ever part of a pair's key, and the orders of a pair are summed
    before they are shuffled. Lines without an order or a product are left out.

    Returns:
        ``product_a`` < ``product_b``, ``orders`` with both, ``orders_a`` and ``orders_b`` with each,
        and ``lift`` = orders * all orders / (orders_a * orders_b).
    """
    orders = lines.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.array_sort(F.collect_set("product_id")).alias("products"))
    orders = materialize(orders)
    firsts = orders.where(F.size("products") > 1).select("products", F.posexplode("products").alias("pos", "product_a"))
    rest = F.slice("products", F.col("pos") + 2, F.size("products"))
    pairs = firsts.select("product_a", F.explode(rest).alias("product_b")).groupBy("product_a", "product_b").agg(
        F.count("*").alias("orders"))
    held = materialize(orders.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("n")))
    for side in ("a", "b"):
        own = bounded_broadcast(held.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}")))
        pairs = pairs.join(own, f"product_{side}")
    lift = F.col("orders").cast("double") * F.col("all") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return attach_scalars(pairs, orders.agg(F.count("*").alias("all"))).select(
        "product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that customers buy in the same order, with how much more often than chance."""
    return product_pairs(read_table(spark, data_dir, "order_lines").select("order_id", "product_id"))


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Share of each month's new customers who order again, by months since their first order.

    One shuffle brings the distinct order months of a customer together, at most as many as the table
    spans. Lines without a customer or a date that parses are left out.

    Returns:
        ``cohort`` (first day of the customers' first month), ``months_after``, ``customers`` in the
        cohort, ``active`` ones in that month and ``retention`` = active / customers.
    """
    months = lines.select("customer_id", month_start(parse_mdy("order_date")).alias("month")).dropna()
    customers = months.groupBy("customer_id").agg(F.collect_set("month").alias("months"))
    active = customers.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    after = 12 * (F.year("month") - F.year("cohort")) + F.month("month") - F.month("cohort")
    counts = active.groupBy("cohort", after.cast("int").alias("months_after")).agg(F.count("*").alias("active"))
    # All customers of a cohort are active in its own month, the first row of its window.
    size = F.first("active").over(Window.partitionBy("cohort").orderBy("months_after"))
    return counts.withColumn("customers", size).select(
        "cohort", "months_after", "customers", "active", (F.col("active") / F.col("customers")).alias("retention"))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention of each month's new customers in the months that follow."""
    return cohort_retention(read_table(spark, data_dir, "order_lines").select("customer_id", "order_date"))


# Reference SQL (DuckDB): pairs of products that share an order, by a self-join.
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH o AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM o GROUP BY product_id),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
      FROM o a JOIN o b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders, x.n AS orders_a, y.n AS orders_b,
       CAST(orders AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM order_lines) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM p JOIN n x ON x.product_id = product_a JOIN n y ON y.product_id = product_b
"""

# Reference SQL (DuckDB): customers of each first-order month who order again in later months.
CUSTOMER_COHORT_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT customer_id, date_trunc('month', try_strptime(order_date, '%m/%d/%y'))::DATE AS month
           FROM order_lines WHERE regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') AND customer_id IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort FROM d GROUP BY customer_id),
s AS (SELECT cohort, count(*) AS customers FROM c GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_after, any_value(customers) AS customers,
       count(*) AS active, count(*) / any_value(customers) AS retention
FROM d JOIN c USING (customer_id) JOIN s USING (cohort) WHERE month IS NOT NULL GROUP BY cohort, months_after
"""
