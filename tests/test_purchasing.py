"""Products bought together and customers who come back."""

from datetime import date

import pytest

from spark_insights.plans import purchasing as P
from tests.conftest import duck, rows_equal


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("sql,fn,key", [
    (P.PRODUCTS_BOUGHT_TOGETHER_SQL, P.products_bought_together, ["product_a", "product_b"]),
    (P.CUSTOMER_COHORT_RETENTION_SQL, P.customer_cohort_retention, ["cohort", "months_after"]),
], ids=["pairs", "retention"])
def test_matches_reference_sql(spark, data_root, table_set, sql, fn, key):
    d = f"{data_root}/{table_set}"
    expected = duck(sql, d)
    if "cohort" in key:
        expected["cohort"] = expected["cohort"].dt.date
    rows_equal(fn(spark, d), expected, key)


def test_pairs_by_hand(spark):
    orders = {1: "pq", 2: "pqq", 3: "p", 4: "r", None: "pr", 5: [None, "r"]}
    rows = [(order, product) for order, products in orders.items() for product in products]
    got = P.product_pairs(spark.createDataFrame(rows, "order_id long, product_id string")).collect()
    assert [tuple(r) for r in got] == [("p", "q", 2, 3, 2, 2 * 5 / 6)]


def test_a_product_in_every_order_pairs_with_all_others(spark):
    rows = [(i, p) for i in range(200) for p in ("hot", f"p{i % 50:02d}")]
    got = P.product_pairs(spark.createDataFrame(rows, "order_id long, product_id string")).collect()
    assert len(got) == 50 and {(r.product_a, r.orders, r.orders_a, r.orders_b, r.lift) for r in got} == {("hot", 4, 200, 4, 1.0)}


def test_retention_by_hand(spark):
    lines = [("a", "1/31/16"), ("a", "2/1/16"), ("a", "2/1/16"), ("b", "1/2/16"), ("c", "12/9/15"), ("c", "1/1/17"),
             ("d", "2/30/16"), (None, "1/1/16"), ("e", None)]
    got = P.cohort_retention(spark.createDataFrame(lines * 2, "customer_id string, order_date string")).collect()
    jan, dec = date(2016, 1, 1), date(2015, 12, 1)
    assert sorted(tuple(r) for r in got) == [(dec, 0, 1, 1, 1.0), (dec, 13, 1, 1, 1.0), (jan, 0, 2, 2, 1.0), (jan, 1, 2, 1, 0.5)]
