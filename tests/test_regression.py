"""Gradient-descent linear regression: worked values, persistence, SQL function and gradient."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.linalg import Vectors

from skein.operators.regression import GDLinearRegression, GDLinearRegressionModel, gradient, sufficient_statistics
from skein.plans import regression_jobs as R
from tests.conftest import data_folder

TRAIN = [[1, 1, 3], [1, 2, 5], [2, 3, 8], [2, 4, 10], [3, 5, 13]]
TEST = [[1, 1], [1, 2], [2, 3], [2, 4]]


@pytest.fixture
def train(spark):
    return spark.createDataFrame([([float(a), float(b)], float(y)) for a, b, y in TRAIN],
                                 "features array<double>, label double")


@pytest.fixture
def test_rows(spark):
    return spark.createDataFrame([(i, [float(a), float(b)]) for i, (a, b) in enumerate(TEST)],
                                 "id long, features array<double>")


def numpy_descent(x, y, step=0.01, iters=101):
    w, b = np.zeros(x.shape[1]), 0.0
    for _ in range(iters):
        e = x @ w + b - y
        w, b = w - step * (x * e[:, None]).mean(axis=0), b - step * e.mean()
    return w, b


def test_worked_fit_and_predictions(train, test_rows):
    model = GDLinearRegression().fit(train)
    assert model.weights == pytest.approx([1.053377, 1.850413], abs=1e-6)
    assert model.intercept == pytest.approx(0.425601, abs=1e-6)
    preds = [r["prediction"] for r in model.transform(test_rows).orderBy("id").collect()]
    assert preds == pytest.approx([3.329391, 5.179804, 8.083594, 9.934007], abs=1e-6)
    for p, want in zip(preds, [3, 5, 8, 10]):
        assert abs(p - want) <= 0.5


def test_one_pass_equals_row_by_row_descent(train):
    x = np.array([[a, b] for a, b, _ in TRAIN], float)
    y = np.array([t for _, _, t in TRAIN], float)
    w, b = numpy_descent(x, y)
    model = GDLinearRegression().fit(train)
    assert model.weights == pytest.approx(list(w), abs=1e-12)
    assert model.intercept == pytest.approx(b, abs=1e-12)


def test_reloaded_model_and_estimator(train, test_rows, scratch):
    est = GDLinearRegression(stepSize=0.01, maxIter=101)
    est.write().overwrite().save(f"{scratch}/est")
    again = GDLinearRegression.load(f"{scratch}/est")
    assert again.getStepSize() == 0.01 and again.getMaxIter() == 101
    model = again.fit(train)
    model.write().overwrite().save(f"{scratch}/model")
    loaded = GDLinearRegressionModel.load(f"{scratch}/model")
    assert loaded.uid == model.uid
    a = [r["prediction"] for r in model.transform(test_rows).orderBy("id").collect()]
    b = [r["prediction"] for r in loaded.transform(test_rows).orderBy("id").collect()]
    assert a == b


def test_pipeline_round_trip(train, test_rows, scratch):
    pm = Pipeline(stages=[GDLinearRegression(outputCol="y_hat")]).fit(train)
    pm.write().overwrite().save(f"{scratch}/pm")
    out = PipelineModel.load(f"{scratch}/pm").transform(test_rows).orderBy("id").collect()
    assert [r["y_hat"] for r in out] == pytest.approx([3.329391, 5.179804, 8.083594, 9.934007], abs=1e-6)


def test_sql_function_matches_column(spark, train, test_rows):
    model = GDLinearRegression().fit(train)
    model.register_sql_function(spark, "two_feature_predict")
    test_rows.createOrReplaceTempView("regression_test_rows")
    rows = spark.sql("SELECT id, two_feature_predict(features[0], features[1]) AS p FROM regression_test_rows").collect()
    col = {r["id"]: r["prediction"] for r in model.transform(test_rows).collect()}
    for r in rows:
        assert r["p"] == col[r["id"]]


def test_invalid_feature_rows_predict_null(spark, train):
    model = GDLinearRegression().fit(train)
    df = spark.createDataFrame([(1, [1.0]), (2, None), (3, [1.0, float("nan")])], "id long, features array<double>")
    assert all(r["prediction"] is None for r in model.transform(df).collect())


def test_gradient_at_fixed_point(train):
    x = np.array([[a, b] for a, b, _ in TRAIN], float)
    y = np.array([t for _, _, t in TRAIN], float)
    e = x @ np.array([1.0, 1.0]) - y
    r = gradient(train, "features", "label", [1.0, 1.0], 0.0).first()
    assert r["grad"] == pytest.approx(list((x * e[:, None]).mean(axis=0)))
    assert r["grad_intercept"] == pytest.approx(e.mean())
    assert r["rows"] == 5


def test_training_job_ignores_partitioning(spark, scratch):
    root = data_folder("sf0.01")
    rows = R.training_rows(spark, root)
    a = R.estimator().fit(rows)
    b = R.estimator().fit(rows.repartition(7, "row_id"))
    assert a.weights == pytest.approx(b.weights, rel=1e-12)
    assert a.intercept == pytest.approx(b.intercept, rel=1e-12)


def test_no_training_rows_fails(spark):
    empty = spark.createDataFrame([], "features array<double>, label double")
    with pytest.raises(ValueError):
        GDLinearRegression(numFeatures=2).fit(empty)


def test_scoring_job_registers_sql_function(spark, scratch):
    root = data_folder("sf0.01")
    preds = {r["row_id"]: r["prediction"] for r in R.linreg_scoring(spark, root, scratch).collect()}
    sql = spark.sql(
        f"SELECT row_id, {R.SQL_FUNCTION}(packed[0], packed[1], packed[2]) AS p FROM parquet.`{root}/regression_rows.parquet` "
        "WHERE split = 'test' AND size(packed) = 3").collect()
    for r in sql:
        if preds[r["row_id"]] is not None:
            assert r["p"] == preds[r["row_id"]]


def test_a_thousand_features_in_one_pass(spark):
    draw = np.random.default_rng(1)
    x, y = draw.standard_normal((300, 1000)), draw.standard_normal(300)
    rows = [(v.tolist(), float(l)) for v, l in zip(x, y)] + [(None, 1.0), ([0.0] * 1000, None)]
    found = sufficient_statistics(spark.createDataFrame(rows, "features array<double>, label double").repartition(5), "features", "label", 1000)
    assert found["n"] == 300 and found["sy"] == pytest.approx(y.sum())
    for name, expected in (("sx", x.sum(0)), ("sxy", x.T @ y), ("sxx", x.T @ x)):
        np.testing.assert_allclose(found[name], expected, atol=1e-9)


def test_vector_columns_give_the_same_model(spark):
    rows = [([0.0, 1.0], 2.0), ([1.0, 0.0], 1.0), ([0.0, 0.0], 0.5), ([2.0, 1.0], 4.0)]
    made = [lambda v: v, Vectors.dense, lambda v: Vectors.sparse(2, {i: x for i, x in enumerate(v) if x})]
    results = []
    for make in made:
        table = spark.createDataFrame([(make(v), l) for v, l in rows], ["features", "label"]).coalesce(1)
        model = GDLinearRegression(maxIter=50).fit(table)
        results.append((model.weights, model.intercept, [r.prediction for r in model.transform(table).orderBy("label").collect()]))
    assert results[0] == results[1] == results[2]
