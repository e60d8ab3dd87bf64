"""Ingest jobs set aside exactly the rows their valid output leaves out."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from skein.plans import blackjack_jobs, forecast_jobs, landmark_jobs, plate_jobs, regression_jobs
from tests.conftest import data_folder

ROOT = data_folder("odd")


def table(spark, name):
    return spark.read.parquet(os.path.join(ROOT, f"{name}.parquet"))


def test_regression_training_quarantine(spark, scratch):
    regression_jobs.linreg_training(spark, ROOT, scratch)
    bad = spark.read.parquet(f"{scratch}/quarantine").count()
    train = table(spark, "regression_rows").where(F.col("split") == "train").count()
    assert bad + regression_jobs.training_rows(spark, ROOT).count() == train
    assert os.path.isdir(f"{scratch}/estimator") and os.path.isdir(f"{scratch}/model")


def test_hand_ingest_quarantine(spark, scratch):
    blackjack_jobs.hand_log_ingest(spark, ROOT, scratch)
    bad = spark.read.parquet(f"{scratch}/quarantine")
    assert bad.where(F.col("action").isin(0, 1, 2)).count() == 0
    steps = spark.read.parquet(f"{scratch}/steps")
    assert steps.count() == steps.select("step_id").distinct().count()


def test_perf_load_quarantine(spark, scratch):
    forecast_jobs.perf_series_load(spark, ROOT, scratch)
    bad = spark.read.parquet(f"{scratch}/quarantine").count()
    valid, _ = forecast_jobs.valid_rows(spark, ROOT)
    assert bad + valid.count() == table(spark, "perf_lists").count()


def test_annotation_ingest_quarantine(spark, scratch):
    plates = plate_jobs.annotation_ingest(spark, ROOT, scratch)
    bad = spark.read.parquet(f"{scratch}/quarantine_plates")
    assert plates.join(bad, ["file", "plate_idx"]).count() == 0
    assert bad.count() > 0


def test_landmark_scan_quarantine(spark, scratch):
    landmark_jobs.landmark_annotation_scan(spark, ROOT, scratch)
    bad = spark.read.parquet(f"{scratch}/quarantine").count()
    parsed = landmark_jobs.parse_lines(table(spark, "landmark_lines"))
    assert bad == parsed.where(~F.col("header") & ~F.col("valid")).count()
    assert bad + parsed.where("header OR valid").count() == table(spark, "landmark_lines").count()


def test_photo_ingest_quarantine(spark, scratch):
    clean = landmark_jobs.photo_ingest(spark, ROOT, scratch).count()
    bad = spark.read.parquet(f"{scratch}/quarantine").count()
    assert clean + bad == table(spark, "photos").count()
    assert "data" in spark.read.parquet(f"{scratch}/photos").columns
