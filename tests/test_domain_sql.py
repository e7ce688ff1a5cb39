import pytest
from pyspark.sql import functions as F

from spark_insights.plans import league, segments
from tests.conftest import duck, rows_equal

TABLES = ("grocery_spend", "store_visits", "league_matches", "league_standings")
CASES = [
    (segments, "SPEND_SHARES_SQL", segments.spend_shares, ["cust_id", "category"]),
    (segments, "STANDARDIZED_SPEND_SHARES_SQL", segments.standardized_spend_shares, ["cust_id", "category"]),
    (segments, "CATEGORY_SPEND_SUMMARY_SQL", segments.category_spend_summary, ["category"]),
    (segments, "CUSTOMER_KPIS_SQL", segments.customer_kpis, ["customers"]),
    (segments, "WEEKLY_BRAND_TRAFFIC_SQL", segments.weekly_brand_traffic, ["week", "brand"]),
    (segments, "WEEKLY_BRAND_TRAFFIC_SHARE_SQL", segments.weekly_brand_traffic_share, ["week", "brand"]),
    (segments, "VISIT_LEVEL_VIOLATIONS_SQL", segments.visit_level_violations, ["x", "variable"]),
    (segments, "CUSTOMER_VERSIONS_SQL", segments.customer_versions, list(segments.VERSION_COLUMNS)),
    (segments, "VISITS_BY_BRAND_BOX_SQL", segments.visits_by_brand_box, ["brand", "variable"]),
    (segments, "SPEND_BY_DEMOGRAPHIC_SQL", segments.spend_by_demographic, ["level"]),
    (segments, "VISIT_DEMOGRAPHICS_BALANCE_SQL", segments.visit_demographics_balance, ["brand", "variable", "level"]),
    (segments, "CUSTOMER_MIX_SQL", lambda spark, d: segments.customer_mix_frame(segments.read_table(spark, d, "store_visits")),
     ["week", "variable", "level"]),
    (league, "TEAM_SEASON_ATTENDANCE_SQL", league.team_season_attendance, ["division", "season", "team"]),
    (league, "SEASON_STANDINGS_SQL", league.season_standings, ["division", "season", "team_id"]),
]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name,fn,key", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, data_root, table_set, module, name, fn, key):
    d = f"{data_root}/{table_set}"
    got = fn(spark, d)
    expected = duck(getattr(module, name), d, TABLES)
    rows_equal(got, expected, key, float_tol=1e-6)
