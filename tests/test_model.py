"""Feature matrix, exact stratified split, ridge logistic fit against a NumPy solve, report."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareplane.operators import model


def test_quotas_follow_largest_remainder():
    assert model.test_quotas({0: 2, 1: 1}) == {0: 1, 1: 0}
    assert model.test_quotas({0: 16655, 1: 15264}) == {0: 4997, 1: 4579}
    assert model.test_quotas({0: 5, 1: 5}) == {0: 2, 1: 1}
    q = model.test_quotas({0: 7, 1: 3, 2: 1})
    assert sum(q.values()) == 4


def test_split_is_exact_and_reproducible(spark):
    rows = spark.range(0, 5000).select(
        (F.col("id") % 7).cast("double").alias("lead_time_days"), F.lit(0.0).alias("delta_from_3d_min"),
        F.lit(1.0).alias("price_usd"), F.when(F.col("id") % 3 == 0, 1).otherwise(0).alias("label"),
    )
    # Whole-row copies may stand for each other.
    rows = rows.unionByName(rows.limit(400))
    a = model.stratified_split(rows, seed=42)
    counts = {r.label: (r.rows, r.test_rows) for r in model.split_summary(a).collect()}
    quotas = model.test_quotas({k: v[0] for k, v in counts.items()})
    assert {k: v[1] for k, v in counts.items()} == quotas
    b = model.stratified_split(rows.repartition(9, "lead_time_days"), seed=42)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_split_does_not_depend_on_partitions(spark):
    rows = spark.range(3000).selectExpr("double(id) lead_time_days", "0D delta_from_3d_min", "1D price_usd", "int(id % 4 = 0) label")
    picked = lambda r: {x.lead_time_days for x in model.stratified_split(r).where("is_test").collect()}
    assert picked(rows.repartition(4)) == picked(rows.repartition(9))


def test_many_copies_of_a_row_are_dealt_out_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(model, "_COPIES_A_BLOCK", 10)
    rows = spark.createDataFrame([(1.0, None, 1)] * 95 + [(2.0, 5.0, 0)] * 10 + [(3.0, 5.0, 0)], "a double, b double, label int")
    split = model.stratified_split(rows)
    assert split.drop("is_test").exceptAll(rows).isEmpty() and rows.exceptAll(split.drop("is_test")).isEmpty()
    quotas = model.test_quotas({1: 95, 0: 11})
    assert {r.label: r.test_rows for r in model.split_summary(split).collect()} == quotas


def test_empty_input_is_an_error(spark):
    empty = spark.createDataFrame([], "lead_time_days int, delta_from_3d_min double, price_usd double, label_buy int")
    with pytest.raises(model.EmptyInputError):
        model.feature_matrix(empty)


def newton(x, y, c=1.0):
    x1 = np.c_[x, np.ones(len(x))]
    w = np.zeros(x1.shape[1])
    pen = np.diag([1 / c] * x.shape[1] + [0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-(x1 @ w)))
        g = x1.T @ (p - y) + pen @ w
        h = (x1 * (p * (1 - p))[:, None]).T @ x1 + pen
        step = np.linalg.solve(h, g)
        w -= step
        if np.abs(step).max() < 1e-14:
            break
    return w


def test_fit_matches_exact_minimiser(spark):
    rng = np.random.default_rng(7)
    x = np.c_[rng.integers(-5, 60, 400), rng.exponential(20, 400) * (rng.random(400) < 0.5), rng.uniform(50, 900, 400)]
    y = ((x[:, 1] <= 0) | (rng.random(400) < 0.1)).astype(int)
    df = spark.createDataFrame(
        [(float(a), float(b), float(c), int(t)) for (a, b, c), t in zip(x, y)],
        "lead_time_days double, delta_from_3d_min double, price_usd double, label int",
    )
    fit = model.fit_logreg(df)
    want = newton(x, y)
    got = np.r_[fit.weights, fit.intercept]
    assert np.allclose(got, want, rtol=1e-7, atol=1e-9)
    scored = model.predict(fit, df).collect()
    assert all((r.probability > 0.5) == (r.prediction == 1) for r in scored)


def test_report_handles_zero_division(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (1, 0), (0, 1)], "label int, prediction int")
    rows = {r[0]: r[1:] for r in model.classification_report(df)}
    assert rows["0"] == (0.0, 0.0, 0.0, 1)
    assert rows["1"][0] == pytest.approx(2 / 3) and rows["1"][1] == pytest.approx(2 / 3)
    assert rows["accuracy"] == (None, None, 0.5, 4)
    assert rows["macro avg"][3] == 4 and rows["weighted avg"][0] == pytest.approx(0.5)
