import pytest

from spark_insights.plans import reviews
from tests.conftest import duck, rows_equal

CASES = [
    ("LIGHT_CLEAN_TEXT_SQL", reviews.light_clean_text, ["review_id"]),
    ("WORD_COUNT_BY_SCORE_SQL", reviews.word_count_by_score, ["score"]),
    ("WORD_COUNT_TRIM_SQL", reviews.word_count_trim, ["review_id"]),
    ("REVIEWS_PER_PRODUCT_HISTOGRAM_SQL", reviews.reviews_per_product_histogram, ["entity", "lower"]),
    ("RAW_BIGRAM_FREQUENCIES_SQL", reviews.raw_bigram_frequencies, ["word1", "word2"]),
    ("POPULARITY_SCORE_COMPARISON_SQL", reviews.popularity_score_comparison, ["class"]),
    ("REVIEW_ACTIVITY_STATS_SQL", reviews.review_activity_stats, ["entity"]),
]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, table_set, name, fn, key):
    d = f"{data_root}/{table_set}"
    rows_equal(fn(spark, d), duck(getattr(reviews, name), d), key, float_tol=1e-6)
