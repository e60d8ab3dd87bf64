"""Period parsing, scaling and the per-series network."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from skein.operators import forecast as FC
from skein.plans import forecast_jobs as FJ
from tests.conftest import data_folder


@pytest.mark.parametrize("text,t", [("06/1993", 6), ("11/1993", 11), ("06/2020", 330), (" 6/2004 ", 138),
                                    ("13/2000", None), ("2000", None), (None, None), ("06/20001", None)])
def test_month_index(spark, text, t):
    df = spark.createDataFrame([(text,)], "d string")
    assert df.select(FC.month_index(F.col("d"))).first()[0] == t


def test_population_scaling_worked_case(spark):
    months = [6 + 12 * (i // 2) + (5 if i % 2 else 0) for i in range(55)]
    df = spark.createDataFrame([("s", m, float(m)) for m in months], "g string, t int, value double")
    r = FC.standard_scale(df, ["g"], log=False).first()
    assert np.mean(months) == pytest.approx(167.509091, abs=1e-6)
    assert r["mean"] == pytest.approx(167.509091, abs=1e-6)
    assert r["sd"] == pytest.approx(95.248359, abs=1e-6)


def test_scaling_inverts(spark):
    rows = FJ.scaled(spark, data_folder("sf0.01")).collect()
    for r in rows[:200]:
        assert np.exp(r["scaled"] * r["sd"] + r["mean"]) == pytest.approx(r["value"], rel=1e-9)


def test_network_loss_falls(spark):
    fits = FJ.mlp_fit(spark, data_folder("sf0.01")).collect()
    assert fits
    falling = [f for f in fits if f["points"] > 3]
    assert all(f["losses"][-1] <= f["losses"][0] for f in falling)
    assert all(len(f["losses"]) == 200 and len(f["w1"]) == 10 for f in fits)


def test_forward_pass_expression_matches_numpy(spark):
    w1, b1, w2 = FJ.STANDIN_W1, FJ.STANDIN_B1, FJ.STANDIN_W2
    df = spark.createDataFrame([(x,) for x in (-2.0, -0.3, 0.0, 1.7)], "x double")
    got = [r[0] for r in df.select(FC.mlp_forward(F.col("x"), w1, b1, w2, FJ.STANDIN_B2)).collect()]
    want = [FJ.STANDIN_B2 + float(np.dot(w2, np.maximum(0, np.multiply(w1, x) + b1))) for x in (-2.0, -0.3, 0.0, 1.7)]
    assert got == pytest.approx(want, abs=1e-12)


def test_forecast_covers_history_and_ten_future_periods(spark):
    out = FJ.perf_forecast(spark, data_folder("sf0.01"))
    fut = out.where("kind = 'future'").groupBy("list_name", "measure").count().collect()
    assert fut and all(r["count"] == 10 for r in fut)
    assert out.where("forecast IS NULL").count() == 0


def test_reports_merge_keeps_latest(spark, scratch):
    root = data_folder("sf0.01")
    first = FJ.perf_series_load(spark, root, scratch).count()
    again = FJ.perf_series_load(spark, root, scratch).count()
    assert first == again


def test_later_load_replaces_only_its_lists(spark, scratch):
    import os
    root = data_folder("sf0.01")
    out = os.path.join(scratch, "out")
    first = {(r["list_name"], r["t"], r["measure"]): r["value"] for r in FJ.perf_series_load(spark, root, out).collect()}
    # A made-up later report for one list and period, with a larger row id and new values.
    key = sorted(first)[0]
    raw = spark.read.parquet(f"{root}/perf_lists.parquet")
    later = os.path.join(scratch, "later")
    period = f"{(key[1] - 1) % 12 + 1:02d}/{1993 + (key[1] - 1) // 12}"
    spark.createDataFrame([(10**12, key[0], period, 1.0, None, 3.0)], raw.schema) \
        .write.parquet(f"{later}/perf_lists.parquet")
    second = {(r["list_name"], r["t"], r["measure"]): r["value"] for r in FJ.perf_series_load(spark, later, out).collect()}
    assert second[(key[0], key[1], "rank1")] == 1.0
    assert (key[0], key[1], "rank500") not in second
    assert second[(key[0], key[1], "sum")] == 3.0
    for k, v in first.items():
        if k[:2] != key[:2]:
            assert second[k] == v
