"""Saved scaling figures, and forecasts judged by periods that they haven't seen."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from skein.operators.scaling import fit_scaler, restore, scale
from skein.plans import backtest_jobs as B
from skein.plans.forecast_jobs import series
from tests.conftest import data_folder


def test_new_rows_use_the_saved_figures(spark, scratch):
    # invented series
    rows = spark.createDataFrame([("a", 1, 1.0), ("a", 3, np.e ** 2), ("b", 5, 7.0)], "name string, t int, value double")
    fit_scaler(rows, ["name"]).write.mode("overwrite").parquet(scratch)
    later = spark.createDataFrame([("a", 7, np.e ** 4), ("b", 6, 7.0 * np.e), ("c", 1, 1.0)], "name string, t int, value double")
    scaled = scale(later, spark.read.parquet(scratch), ["name"])
    found = {r.name: r for r in scaled.withColumn("back", restore(F.col("scaled"))).collect()}
    assert set(found) == {"a", "b"}
    assert (found["a"].scaled, found["a"].t_scaled, found["a"].back) == pytest.approx((3.0, 5.0, np.e ** 4))
    assert (found["b"].scaled, found["b"].t_scaled, found["b"].back) == pytest.approx((1.0, 1.0, 7.0 * np.e))


def test_backtest_sees_the_past_only(spark, monkeypatch):
    root = data_folder("sf0.01")
    every = {}
    for r in series(spark, root).where("value > 0").collect():
        every.setdefault((r.list_name, r.measure), {})[r.t] = r.value
    every = {k: dict(sorted(v.items())) for k, v in every.items() if len(v) >= 20}
    found = {}
    for r in B.forecast_backtest(spark, root).collect():
        found.setdefault((r.list_name, r.measure), {})[r.t] = r
    assert set(found) == set(every)
    for key, rows in found.items():
        past, held = list(every[key].items())[:-10], dict(list(every[key].items())[-10:])
        assert {t: r.actual for t, r in rows.items()} == held
        line = np.polyfit([t for t, _ in past], np.log([v for _, v in past]), 1)
        for t, r in rows.items():
            assert r.trend == pytest.approx(np.exp(np.polyval(line, t)), rel=1e-6)
            assert r.forecast_error == pytest.approx(abs(np.log(r.forecast / r.actual)))
            assert r.trend_error == pytest.approx(abs(np.log(r.trend / r.actual)), abs=1e-9)

    def changed(*_):
        w = B.Window.partitionBy(*B.SERIES).orderBy(F.col("t").desc())
        return series(spark, root).withColumn("n", F.row_number().over(w)).withColumn("value", F.when(F.col("n") <= 10, 5.0).otherwise(F.col("value"))).drop("n")

    whole = {k for k, v in every.items()}
    monkeypatch.setattr(B, "series", changed)
    for r in B.forecast_backtest(spark, root).where("actual = 5.0").collect():
        if (r.list_name, r.measure) in whole and r.t in found[r.list_name, r.measure]:
            before = found[r.list_name, r.measure][r.t]
            assert (r.forecast, r.trend) == pytest.approx((before.forecast, before.trend))


def test_milestones_follow_from_the_forecasts(spark, scratch):
    root = data_folder("sf0.01")
    found = B.performance_milestones(spark, root, scratch).collect()
    future = {}
    for r in spark.read.parquet(f"{scratch}/forecasts").where("kind = 'future'").collect():
        future.setdefault((r.list_name, r.measure), []).append((r.t, r.forecast))
    values = {}
    for r in series(spark, root).where("measure <> 'sum'").collect():
        values.setdefault((r.list_name, r.measure), []).append((r.t, r.value))
    assert {(r.list_name, r.measure) for r in found} == set(values)
    for r in found:
        reached = lambda rows: min((t for t, v in rows if v >= B.GOALS[r.measure]), default=None)
        observed = reached(values[r.list_name, r.measure])
        ahead = None if observed is not None else reached(future.get((r.list_name, r.measure), []))
        t = ahead if observed is None else observed
        assert (r.observed_t, r.forecast_t, r.year) == (observed, ahead, None if t is None else pytest.approx(1993 + t / 12))
