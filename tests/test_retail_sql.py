import pytest
from pyspark.sql import functions as F

from spark_insights.plans import retail
from tests.conftest import duck, rows_equal

CASES = [
    ("LINE_MODEL_SQL", lambda s, d: retail.model_from(s, d), ["row_id"]),
    ("SALES_BY_REGION_SQL", retail.sales_by_region, ["region"]),
    ("PROFIT_BY_SEGMENT_SQL", retail.profit_by_segment, ["segment"]),
    ("AVERAGE_ORDER_VALUE_BY_CITY_SQL", retail.average_order_value_by_city, ["city"]),
    ("AVERAGE_ORDER_VALUE_BY_STATE_SQL", retail.average_order_value_by_state, ["state"]),
    ("ORDER_TOTALS_SQL", retail.order_totals, ["order_id"]),
    ("RETAIL_DASHBOARD_KPIS_SQL", retail.retail_dashboard_kpis, ["orders"]),
    ("MONTHLY_CATEGORY_SALES_SQL", retail.monthly_category_sales, ["month", "category"]),
    ("RETURN_RATE_DRILLDOWN_SQL", retail.return_rate_drilldown, ["sub_category"]),
    ("SALES_HISTOGRAM_SQL", retail.sales_histogram, ["bin"]),
    ("MONTHLY_RETURN_RATE_SQL", retail.monthly_return_rate, ["month"]),
    ("LINE_MEASURES_DESCRIBE_SQL", retail.line_measures_describe, ["variable"]),
    ("SALES_BOX_BY_CATEGORY_SQL", retail.sales_box_by_category, ["category"]),
    ("HOLIDAY_SEASON_MONTHS_SQL", retail.holiday_season_months, ["month"]),
    ("DASHBOARD_FILTER_DOMAINS_SQL", retail.dashboard_filter_domains, ["facet", "value"]),
    ("RETAIL_INTEGRITY_REPORT_SQL", retail.retail_integrity_report, ["lines"]),
    ("SALES_OUTLIERS_BY_CATEGORY_SQL", retail.sales_outliers_by_category, ["row_id"]),
]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, table_set, name, fn, key):
    d = f"{data_root}/{table_set}"
    got = fn(spark, d)
    for c, t in got.dtypes:
        if t == "date":
            got = got.withColumn(c, F.col(c).cast("string"))
    expected = duck(getattr(retail, name), d)
    for c in expected.columns:
        if str(expected[c].dtype).startswith("datetime") or c in ("month", "order_date", "ship_date"):
            expected[c] = expected[c].astype(str).where(expected[c].notna(), None)
    rows_equal(got, expected, key, float_tol=1e-6)
