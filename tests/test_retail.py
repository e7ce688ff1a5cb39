import datetime as dt

import pytest
from pyspark.sql import functions as F

from spark_insights.functions.dates import parse_mdy
from spark_insights.plans import retail
from tests.conftest import duck, rows_equal


@pytest.mark.parametrize("name,key", [
    ("RETURN_RATE_BY_CATEGORY_SQL", ["category"]),
    ("MONTHLY_SALES_SQL", ["month"]),
    ("ORDER_DATE_QUARANTINE_SQL", ["row_id"]),
    ("RETURNS_FLAG_LINES_SQL", ["row_id"]),
    ("TOP_SUBCATEGORIES_BY_SALES_SQL", ["sub_category"]),
])
def test_matches_reference_sql(spark, sf, name, key):
    fn = {
        "RETURN_RATE_BY_CATEGORY_SQL": retail.return_rate_by_category,
        "MONTHLY_SALES_SQL": retail.monthly_sales,
        "ORDER_DATE_QUARANTINE_SQL": retail.order_date_quarantine,
        "RETURNS_FLAG_LINES_SQL": retail.returns_flag_lines,
        "TOP_SUBCATEGORIES_BY_SALES_SQL": retail.top_subcategories_by_sales,
    }[name]
    got = fn(spark, sf)
    expected = duck(getattr(retail, name), sf)
    if "month" in expected.columns:
        expected["month"] = expected["month"].astype(str)
        got = got.withColumn("month", F.col("month").cast("string"))
    rows_equal(got, expected, key, float_tol=1e-6)


def test_parse_mdy(spark):
    df = spark.createDataFrame([("1/5/69",), ("11/08/16",), ("2/30/16",), ("3/14/2016",), ("2016-03-14",),
                                (" 1/5/16",), ("",), (None,), ("12/31/68",)], "s string")
    got = [r[0] for r in df.select(parse_mdy("s")).collect()]
    assert got == [dt.date(1969, 1, 5), dt.date(2016, 11, 8), None, None, None, None, None, None, dt.date(2068, 12, 31)]


def _frames(spark, lines, buyers, returns):
    line_schema = ("row_id long, order_id string, order_date string, ship_date string, ship_mode string, "
                   "customer_id string, product_id string, category string, sub_category string, product_name string, "
                   "sales double, quantity long, discount double, profit double")
    return (spark.createDataFrame(lines, line_schema),
            spark.createDataFrame(buyers, "customer_id string, segment string, country string, city string, "
                                          "state string, postal_code string, region string"),
            spark.createDataFrame(returns, "returned string, order_id string"))


def _line(row_id, order, cat, sales=1.0, cust="C1", date="1/5/16", profit=0.5):
    return (row_id, order, date, date, "Std", cust, "P", cat, "Sub", "Name", sales, 1, 0.0, profit)


def test_return_rate_counts_orders_once(spark):
    # A returned order with three lines and a kept order with one line: the rate is 1/2, not 3/4.
    lines, _, returns = _frames(spark, [_line(1, "A", "X"), _line(2, "A", "X"), _line(3, "A", "X"), _line(4, "B", "X"),
                                        _line(4, "B", "X")], [], [("Yes", "A "), ("Y", "A")])
    out = retail.return_rate_frame(lines, returns).collect()
    assert [(r.category, r.orders, r.returned_orders, r.return_rate) for r in out] == [("X", 2, 1, 0.5)]


def test_line_model_keeps_every_line_once(spark):
    lines, buyers, returns = _frames(
        spark,
        [_line(1, "A", " Tech ", cust="C1"), _line(1, "A", " Tech ", cust="C1"), _line(2, "B", "Tech", cust="C2"),
         _line(3, "C", "Tech", cust="C9", sales=float("nan"))],
        [("C1", "Consumer", "US", "Town", "ST", "00001", "East"), ("C1", "Consumer ", "US", "Other", "ST", "00001", "East"),
         ("C2", None, "US", "City", "ST", "00002", "West"), ("C2", "Corporate", "US", "City", "ST", "00002", "West")],
        [("Yes", "A"), ("Yes", "A"), ("yes", "Z")])
    model = {r.row_id: r for r in retail.line_model(lines, buyers, returns).collect()}
    assert sorted(model) == [1, 2, 3]
    assert model[1].returned == 1 and model[2].returned == 0
    assert model[1].category == "Tech" and model[1].segment == "Consumer" and model[1].city is None
    assert model[2].segment is None and model[2].city == "City"
    assert model[3].segment is None and model[3].sales is None


def test_kpis_empty_selection(spark):
    lines, buyers, returns = _frames(spark, [_line(1, "A", "X")], [("C1", "Consumer", "US", "T", "S", "1", "East")], [])
    model = retail.line_model(lines, buyers, returns)
    row = retail.kpis_frame(retail.dashboard_lines(model, segments=[])).collect()[0]
    assert (row.total_sales, row.total_profit, row.customers, row.orders, row.return_rate) == (0.0, 0.0, 0, 0, None)
    row = retail.kpis_frame(retail.dashboard_lines(model, start="2016-01-05", end="2016-01-05")).collect()[0]
    assert (row.orders, row.customers, row.return_rate) == (1, 1, 0.0)


def test_order_totals_first_non_null(spark):
    lines, buyers, returns = _frames(spark, [_line(2, "A", "X", date="1/6/16"), _line(1, "A", "X", date="bad"),
                                             _line(3, "A", "X", sales=2.0)], [], [("Yes", "A")])
    row = retail.order_totals_frame(retail.line_model(lines, buyers, returns)).collect()[0]
    assert row.order_date == dt.date(2016, 1, 6) and row.sales == 4.0 and row.returned == 1 and row.lines == 3


def test_buyer_conflicts(spark):
    _, buyers, _ = _frames(spark, [], [("C1", "A", "US", "T", "S", "1", "E"), ("C1", "A", "US", "T", "S", "1", "E"),
                                      ("C2", "A", "US", "T", "S", "1", "E"), ("C2", None, "US", "U", "S", "1", "E"),
                                      ("C3", "A", "US", "T", "S", "1", "E")], [])
    out = {r.customer_id: r for r in retail.buyer_conflicts_frame(buyers).collect()}
    assert sorted(out) == ["C1", "C2"]
    assert (out["C1"].rows, out["C1"].versions, out["C1"].conflicting) == (2, 1, [])
    assert (out["C2"].rows, out["C2"].versions, out["C2"].conflicting) == (2, 2, ["city", "segment"])


def test_integrity_report_on_odd_tables(spark, odd):
    row = retail.retail_integrity_report(spark, odd).collect()[0]
    con = duck("SELECT count(DISTINCT row_id) AS lines, count(*) FILTER (WHERE customer_id NOT IN "
               "(SELECT customer_id FROM buyers)) AS orphan FROM (SELECT DISTINCT ON (row_id) * FROM order_lines)", odd)
    assert row.lines == con["lines"][0]
    assert row.orphan_lines == con["orphan"][0]


def test_csv_export_round_trip(spark, tmp_path):
    lines, buyers, returns = _frames(spark, [_line(1, "A", 'Say "hi", ok', cust="C1"), _line(2, "B", "Line\nbreak")],
                                     [("C1", "Consumer", "US", "T", "S", "1", "East")], [])
    from spark_insights.sources.files import write_csv_table
    model = retail.line_model(lines, buyers, returns)
    path = str(tmp_path / "export")
    write_csv_table(model, path)
    back = spark.read.option("header", True).option("multiLine", True).option("escape", '"').schema(model.schema).csv(path)
    assert sorted(back.collect()) == sorted(model.collect())


def test_histogram_bins(spark):
    from spark_insights.operators.charts import histogram
    df = spark.createDataFrame([(0.0,), (1.0,), (2.5,), (10.0,), (None,), (float("nan"),)], "x double")
    out = histogram(df, "x", 4).orderBy("bin").collect()
    assert [(r.bin, r.lower, r.upper, r["count"]) for r in out] == [
        (1, 0.0, 2.5, 2), (2, 2.5, 5.0, 1), (3, 5.0, 7.5, 0), (4, 7.5, 10.0, 1)]
    same = histogram(spark.createDataFrame([(3.0,), (3.0,)], "x double"), "x", 4).collect()
    assert [(r.bin, r.lower, r.upper, r["count"]) for r in same] == [(1, 3.0, 3.0, 2)]


def test_ship_delay(spark):
    lines, _, _ = _frames(spark, [], [], [])
    rows = [(1, "A", "1/1/16", "1/4/16"), (2, "A", "1/1/16", "1/2/16"), (3, "B", "1/5/16", "1/1/16"),
            (4, "A", "bad", "1/1/16"), (4, "A", "bad", "1/1/16")]
    df = spark.createDataFrame([(r, "O", od, sd, " Std ", "C", "P", "X", "S", "N", 1.0, 1, 0.0, 0.0) for r, _, od, sd in rows],
                               lines.schema)
    import tempfile, os
    d = tempfile.mkdtemp(prefix="ship-", dir="/tmp")
    df.write.parquet(os.path.join(d, "order_lines.parquet"))
    out = retail.ship_delay_by_mode(spark, d).collect()
    assert [(r.ship_mode, r.lines, r.mean_delay, r.median_delay, r.early_lines) for r in out] == [("Std", 3, 0.0, 1.0, 1)]


def test_approximate_queries_meet_their_bounds(spark, sf):
    import numpy as np
    lines = retail.typed_lines(retail.read_table(spark, sf, "order_lines")).toPandas()
    approx = {r.month: r for r in retail.approx_monthly_customers(spark, sf).collect()}
    dated = lines[lines.order_date.notna()].assign(month=lambda d: d.order_date.map(lambda x: x.replace(day=1)))
    exact = dated.groupby("month").agg(customers=("customer_id", "nunique"), lines=("row_id", "nunique"))
    within = [abs(approx[m].customers - row.customers) <= 0.05 * row.customers for m, row in exact.iterrows()]
    assert set(approx) == set(exact.index) and all(approx[m].lines == row.lines for m, row in exact.iterrows())
    assert sum(within) >= 0.95 * len(within) and all(r.customers >= 1 for r in approx.values())
    quart = {r.category: r for r in retail.approx_sales_quartiles(spark, sf).collect()}
    for cat, g in lines[lines.sales.notna()].groupby("category"):
        v = np.sort(g.sales.to_numpy())
        n = len(v)
        assert quart[cat].n == n
        for p, q in ((0.25, quart[cat].q1), (0.5, quart[cat].median), (0.75, quart[cat].q3)):
            assert q in set(v)
            ranks = np.flatnonzero(v == q) + 1
            target = p * n
            assert np.min(np.abs(ranks - target)) <= 0.01 * n + 1


def test_scatter_sample_is_exact_and_repeatable(spark, sf):
    full = retail.sales_profit_scatter(spark, sf).count()
    a = sorted(r.row_id for r in retail.sales_profit_scatter(spark, sf, max_rows=250).collect())
    b = sorted(r.row_id for r in retail.sales_profit_scatter(spark, sf, max_rows=250).collect())
    assert a == b and len(set(a)) == 250 < full


def test_wide_monthly_sales_can_be_stored_and_equal_the_long_form(spark, sf, tmp_path):
    from spark_insights.plans.retail import monthly_category_sales, monthly_category_sales_wide
    monthly_category_sales_wide(spark, sf).write.parquet(str(tmp_path / "wide"))
    wide = spark.read.parquet(str(tmp_path / "wide")).collect()
    total = {}
    for r in monthly_category_sales(spark, sf).collect():
        total[r.month] = total.get(r.month, 0) + r.sales
    assert {r.month for r in wide} == set(total)
    for r in wide:
        assert abs(sum(v for k, v in r.asDict().items() if k != "month") - total[r.month]) < 1e-6 * max(1, abs(total[r.month]))


def test_only_needed_columns_are_read(spark, sf):
    from spark_insights.plans import retail
    for query, columns in ((retail.monthly_sales, {"row_id", "order_date", "sales"}), (retail.sales_histogram, {"row_id", "sales"}),
                           (retail.top_subcategories_by_sales, {"row_id", "sub_category", "sales"})):
        plan = query(spark, sf)._jdf.queryExecution().executedPlan().toString()
        read = {c.split(":")[0] for part in plan.split("ReadSchema: struct<")[1:] for c in part.split(">")[0].split(",")}
        assert read == columns


def test_a_date_with_a_line_end_does_not_parse(spark):
    from spark_insights.functions.dates import parse_mdy
    rows = spark.createDataFrame([("1/5/16",), ("1/5/16\n",)], "d string").select(parse_mdy("d").alias("d")).collect()
    assert rows[0].d is not None and rows[1].d is None
