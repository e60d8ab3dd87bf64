"""Pixel kernels, image jobs and small episode operators."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.types import LongType, StructField, StructType

from skein.operators import images as IM
from skein.plans import blackjack_jobs as B
from skein.plans import image_jobs as IJ
from tests.conftest import data_folder


def test_resize_keeps_constant_images_and_sums():
    img = np.full((37, 53, 3), 90, dtype=np.uint8)
    for h, w in ((128, 181), (10, 14), (37, 53)):
        out = IM.resize(img, h, w)
        assert out.shape == (h, w, 3)
        assert np.allclose(out, 90.0)
    assert np.allclose(IM.area_matrix(8, 4).sum(axis=1), 1.0)


def test_affine_identity_and_flip():
    img = np.random.default_rng(0).uniform(0, 1, (16, 16, 3))
    assert np.allclose(IM.affine_warp(img, 0.0, 1.0, 0, 0, False, 0.5), img)
    assert np.allclose(IM.affine_warp(img, 0.0, 1.0, 0, 0, True, 0.5), img[:, ::-1])


def test_perspective_of_an_axis_aligned_box_is_a_crop():
    img = np.arange(20 * 30 * 3, dtype=float).reshape(20, 30, 3)
    corners = np.array([[5, 4], [14, 4], [14, 11], [5, 11]], float)
    out = IM.perspective_crop(img, corners, 10, 8)
    assert np.allclose(out, img[4:12, 5:15])


def test_image_prepare_outputs_normalised_128_crops(spark):
    rows = IJ.image_prepare(spark, data_folder("sf0.01")).collect()
    assert rows
    for r in rows:
        x = np.frombuffer(r["pixels"], dtype=np.float32)
        assert x.size == 3 * 128 * 128 and x.min() >= -1.0 - 1e-6 and x.max() <= 1.0 + 1e-6


def test_plate_crops_have_recogniser_size(spark):
    rows = IJ.plate_crops(spark, data_folder("sf0.1")).collect()
    assert rows
    assert all(len(r["pixels"]) == 320 * 64 * 3 for r in rows)


def test_batch_score_equals_model_predictions(spark, scratch):
    from skein.plans import regression_jobs as R
    scored = {r["row_id"]: r["prediction"] for r in IJ.batch_score(spark, data_folder("sf0.01"), scratch).collect()}
    direct = {r["row_id"]: r["prediction"] for r in R.linreg_scoring(spark, data_folder("sf0.01"), scratch + "/s").collect()}
    for k, v in scored.items():
        assert v == pytest.approx(direct[k], rel=1e-12)


def test_card_count_worked_example(spark):
    # Made-up step: one shoe, cards 5, 10, 2, 9 without a reshuffle.
    from datetime import datetime
    from skein.operators.episodes import running_card_count
    df = spark.createDataFrame([(1, 10, datetime(2026, 3, 1), False, [5, 10, 2, 9])],
                               "table_id long, step_id long, ts timestamp, reshuffled boolean, cards array<int>")
    got = [r["running_count"] for r in running_card_count(df).orderBy("pos").collect()]
    assert got == [1.5, 0.5, 1.0, 0.5]


def test_ucb_worked_example(spark):
    from skein.operators.episodes import ucb_select
    nodes = spark.createDataFrame([(3, [], 0, 10, 0.0), (3, [0], 1, 6, -3.0), (3, [1], 1, 4, -1.0)],
                                  "board_size int, path array<int>, depth int, n long, q double")
    r = ucb_select(nodes, (1.0,)).first()
    assert r["action"] == 0 and r["score"] == pytest.approx(1.376087, abs=1e-6)


def test_hand_ingest_is_insensitive_to_repeats(spark, scratch):
    import os
    root = data_folder("odd")
    raw = spark.read.parquet(f"{root}/hand_steps.parquet")
    twice = os.path.join(scratch, "twice")
    raw.unionByName(raw).write.parquet(f"{twice}/hand_steps.parquet")
    a = sorted(B.hand_log_ingest(spark, root, scratch + "/a").collect())
    b = sorted(B.hand_log_ingest(spark, twice, scratch + "/b").collect())
    assert a == b


def test_area_resize_by_two_is_block_mean():
    img = np.random.default_rng(1).integers(0, 256, (8, 6, 3)).astype(np.uint8)
    want = img.reshape(4, 2, 3, 2, 3).astype(float).mean(axis=(1, 3))
    assert np.allclose(IM.resize(img, 4, 3), want)


def test_pixels_leave_a_task_a_few_images_at_a_time(spark, monkeypatch):
    sizes = []

    class Rows:                                                           # stands for photos; runs the task here
        def mapInPandas(self, run, schema):
            return [sizes.append(len(part)) or part for part in run([pd.DataFrame({"n": range(1000)})])]

    monkeypatch.setattr(IJ, "spread", lambda rows: rows)
    parts = IJ.image_by_image(Rows(), lambda r: (r.n,), StructType([StructField("n", LongType())]))
    assert max(sizes) <= IJ.PIXEL_ROWS and pd.concat(parts)["n"].tolist() == list(range(1000))
