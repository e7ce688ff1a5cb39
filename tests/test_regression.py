"""Logistic regression against Newton's method in NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from spark_insights.operators.regression import fit_logistic
from spark_insights.plans.segments import store_choice_frame, store_choice_model
from spark_insights.sources.tables import read_table


def newton(y: np.ndarray, features: np.ndarray):
    x, b = np.column_stack([np.ones(len(y)), features]), np.zeros(features.shape[1] + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ b))
        information = (x.T * (p * (1 - p))) @ x
        b = b + np.linalg.solve(information, x.T @ (y - p))
    return b, np.sqrt(np.diag(np.linalg.inv(information)))


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_store_choice_equals_newton_and_swaps(spark, data_root, table_set):
    visits = read_table(spark, f"{data_root}/{table_set}", "store_visits")
    v = visits.toPandas()
    v = v[v.store_choice.isin(["store1", "store2"])].dropna(subset=["store1_dist", "store2_dist", "store1_rtg", "store2_rtg"])
    b, se = newton((v.store_choice == "store1").to_numpy(float), np.column_stack([v.store1_dist - v.store2_dist, v.store1_rtg - v.store2_rtg]))
    got = store_choice_model(spark, f"{data_root}/{table_set}").collect()
    assert [r.term for r in got] == ["intercept", "distance", "rating"] and {r.visits for r in got} == {len(v)}
    assert [r.coefficient for r in got] == pytest.approx(b, rel=1e-7)
    assert [r.std_error for r in got] == pytest.approx(se, rel=1e-6)
    other = {"store1_dist": "store2_dist", "store2_dist": "store1_dist", "store1_rtg": "store2_rtg", "store2_rtg": "store1_rtg"}
    swapped = visits.withColumns({a: F.col(c) for a, c in other.items()}).replace({"store1": "store2", "store2": "store1"}, subset="store_choice")
    assert [r.coefficient for r in store_choice_frame(swapped).collect()] == pytest.approx([-b[0], b[1], b[2]], rel=1e-7)


@pytest.mark.parametrize("rows", [
    [],
    [(True, 1.0, 2.0), (True, 3.0, 1.0)],  # one class only
    [(i > 5, float(i), float(i * i % 7)) for i in range(12)],  # a threshold separates the classes
    [(i > 5, float(max(i, 5)), float(i % 3)) for i in range(12)] + [(True, 5.0, 1.0)],  # separated but for ties on the border
    [(i % 3 == 0, float(i % 5), 2.0 * (i % 5)) for i in range(20)],  # one feature is twice the other
    [(i % 3 == 0, float(i % 5), 4.0) for i in range(20)],  # a constant feature
], ids=["empty", "one class", "separated", "ties", "collinear", "constant"])
def test_no_finite_estimate(spark, rows):
    fit = fit_logistic(spark.createDataFrame(rows, "y boolean, a double, b double"), "y", ["a", "b"])
    assert fit == (len(rows), None, None)


def test_strong_but_finite_estimates(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 2)) * [1, 1000] + [50, 0]
    y = rng.random(400) < 1 / (1 + np.exp(-(6 * (x[:, 0] - 50) + x[:, 1] / 400)))
    fit = fit_logistic(spark.createDataFrame([(bool(c), *map(float, r)) for c, r in zip(y, x)], "y boolean, a double, b double"), "y", ["a", "b"])
    b, se = newton(y.astype(float), x - [50, 0])
    assert fit.coefficients == pytest.approx([b[0] - 50 * b[1], b[1], b[2]], rel=1e-6)
    assert fit.std_errors[1:] == pytest.approx(se[1:], rel=1e-6)
