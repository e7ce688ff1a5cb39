import os

import duckdb
import pytest

from spark_insights.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, shuffle_partitions=8, app="spark_insights_tests")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_root):
    """The sf0.01 tables."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    """The small tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


def duck(sql: str, data_dir: str, tables=("order_lines", "buyers", "returned_orders", "reviews", "word_lists")):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def rows_equal(spark_df, expected_pdf, key, float_tol=1e-9):
    """Compare a Spark result with a pandas frame: same columns, same rows by key, floats close."""
    import math
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected_pdf.columns)
    assert len(got) == len(expected_pdf)
    g = got.sort_values(key).reset_index(drop=True)
    e = expected_pdf.sort_values(key).reset_index(drop=True)
    for col in got.columns:
        for a, b in zip(g[col], e[col]):
            if a is None or (isinstance(a, float) and math.isnan(a)):
                assert b is None or (isinstance(b, float) and math.isnan(b)) or str(b) in ("NaT", "<NA>"), (col, a, b)
            elif isinstance(a, float):
                assert abs(a - float(b)) <= float_tol * max(1.0, abs(a)), (col, a, b)
            else:
                assert str(a) == str(b), (col, a, b)
