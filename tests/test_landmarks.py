"""Landmark preparation: worked geometry, augmentation laws, sampling and batching."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from skein.plans import landmark_jobs as LM
from tests.conftest import data_folder

POINTS = "array<struct<x:double,y:double>>"


def test_scale_crop_and_restore_worked_case(spark):
    # Height 200, width 160, point (80, 100): f = 0.8, margins (0, 16), point (64, 64).
    f = 128 / 160
    new_h, new_w = round(200 * f), round(160 * f)
    mx, my = math.floor((new_w - 128) / 2), math.floor((new_h - 128) / 2)
    assert (f, mx, my) == (0.8, 0, 16)
    df = spark.createDataFrame([([(80, 100)],)], "p array<struct<x:int,y:int>>")
    moved = df.select(LM.scale_and_crop(F.col("p"), F.lit(f), F.lit(mx), F.lit(my)).alias("q")).first()["q"][0]
    assert (moved["x"], moved["y"]) == pytest.approx((64.0, 64.0))
    flat = spark.createDataFrame([([64.0, 64.0],)], "p array<double>")
    back = flat.select(LM.restore_points(F.col("p"), F.lit(f), F.lit(mx), F.lit(my)).alias("r")).first()["r"][0]
    assert (back["x"], back["y"]) == pytest.approx((80.0, 100.0))


def test_annotation_scan_keeps_first_valid_line(spark):
    # Made-up annotation lines for the test: a header, a good line, a repeat, a short line, a blank one.
    good = "a.jpg\t" + "\t".join(str(i) for i in range(1942))
    later = "a.jpg\t" + "\t".join("7" for _ in range(1942))
    lines = spark.createDataFrame(
        [(1, "file_name\tPoint_M0_X"), (2, good + "\r"), (3, later), (4, "b.jpg\t1\t2"), (5, ""), (6, good + "\t")],
        "line_no long, line string")
    parsed = LM.parse_lines(lines)
    valid = {r["line_no"] for r in parsed.where("valid").collect()}
    assert valid == {2, 3, 6}
    first = (parsed.where("valid").groupBy("file_name")
             .agg(F.min_by(F.struct("line_no", "points"), "line_no").alias("r")).first())
    assert first["r"]["line_no"] == 2
    assert first["r"]["points"][1]["x"] == 2 and first["r"]["points"][1]["y"] == 3


def test_hflip_twice_restores_and_share_is_near_half(spark):
    s = LM.hflip_points(spark, data_folder("sf0.1")).collect()
    n = len(s)
    share = sum(r["flipped"] for r in s) / n
    assert abs(share - 0.5) <= 3 / math.sqrt(n)
    df = spark.createDataFrame([([(10.0, 20.0), (127.5, 3.0)],)], f"p {POINTS}")
    twice = df.select(LM.flip_points(LM.flip_points(F.col("p"), F.lit(True)), F.lit(True)).alias("q")).first()["q"]
    assert [(p["x"], p["y"]) for p in twice] == [(10.0, 20.0), (127.5, 3.0)]


def test_affine_identity_and_recorded_parameters(spark):
    df = spark.createDataFrame([([(10.0, 20.0), (64.0, 64.0)],)], f"p {POINTS}")
    same = df.select(LM.affine(F.col("p"), F.lit(0.0), F.lit(1.0), F.lit(0), F.lit(0)).alias("q")).first()["q"]
    assert [c for p in same for c in (p["x"], p["y"])] == pytest.approx([10.0, 20.0, 64.0, 64.0])
    rows = LM.affine_points(spark, data_folder("sf0.01")).collect()
    samples = {r["file_name"]: r["points"] for r in LM.landmark_sample_prep(spark, data_folder("sf0.01")).collect()}
    for r in rows:
        assert -10 < r["angle"] < 10 and 0.9 < r["scale"] < 1.1 and -12 <= r["tx"] <= 12 and -12 <= r["ty"] <= 12
        a = r["scale"] * math.cos(math.radians(r["angle"]))
        b = r["scale"] * math.sin(math.radians(r["angle"]))
        p, q = samples[r["file_name"]][0], r["points"][0]
        assert q["x"] == pytest.approx(a * p["x"] + b * p["y"] + (1 - a) * 64 - b * 64 + r["tx"])
        assert q["y"] == pytest.approx(-b * p["x"] + a * p["y"] + b * 64 + (1 - a) * 64 + r["ty"])


def test_shuffle_batches_structure(spark):
    root = data_folder("sf0.1")
    rows = LM.shuffle_batches(spark, root).collect()
    samples = LM.landmark_sample_prep(spark, root).collect()
    n_train = sum(r["split"] == "train" for r in samples)
    n_val = sum(r["split"] == "val" for r in samples)
    train = [r for r in rows if r["split"] == "train"]
    val = [r for r in rows if r["split"] == "val"]
    assert len(train) == (n_train // 256) * 256 and len(val) == n_val
    slots = {(r["split"], r["batch"], r["pos_in_batch"]) for r in rows}
    assert len(slots) == len(rows)
    again = {r["file_name"]: (r["batch"], r["pos_in_batch"]) for r in LM.shuffle_batches(spark, root).collect()}
    assert again == {r["file_name"]: (r["batch"], r["pos_in_batch"]) for r in rows}


def test_sample_rows_is_reproducible_and_exact(spark):
    root = data_folder("sf0.1")
    a = sorted(r["file_name"] for r in LM.sample_rows(spark, root).collect())
    b = sorted(r["file_name"] for r in LM.sample_rows(spark, root).collect())
    assert a == b and len(set(a)) == LM.SAMPLE_SIZE


def test_sample_rows_fails_when_too_few(spark, scratch):
    # Made-up single annotation line for the test.
    line = "a.jpg\t" + "\t".join("1" for _ in range(1942))
    spark.createDataFrame([(1, line)], "line_no long, line string").write.parquet(f"{scratch}/landmark_lines.parquet")
    with pytest.raises(ValueError):
        LM.sample_rows(spark, scratch)


def test_submission_has_61_columns(spark, scratch):
    t = LM.landmark_submission(spark, data_folder("sf0.01"), scratch)
    assert len(t.columns) == 61 and t.columns[:3] == ["file_name", "Point_M0_X", "Point_M0_Y"]
    back = spark.read.option("header", True).csv(f"{scratch}/submission")
    assert back.count() == t.count()


def test_mirrored_points_take_the_place_of_their_counterparts(spark):
    # a made-up face of two eyes and a nose
    face = spark.createDataFrame([([(1.0, 0.0), (5.0, 0.5), (3.0, 2.0)],)], "points array<struct<x:double,y:double>>")
    mirrored = face.select(LM.renumber_mirrored(LM.flip_points(F.col("points"), F.lit(True), 6), [1, 0, 2])).first()[0]
    assert [tuple(p) for p in mirrored] == [(1.0, 0.5), (5.0, 0.0), (3.0, 2.0)]


def test_counterparts_do_not_depend_on_place_and_size(spark, monkeypatch):
    # made-up faces of four points, then the same ones moved and enlarged
    faces = [[(0, 0), (10, 1), (4, 8), (6, 8)], [(2, 1), (20, 0), (9, 15), (12, 16)], [(1, 1), (1, 2), (1, 3), (1, 4)]]
    moved = [[(3 * x + 7 * i, 5 * y - i) for x, y in face] for i, face in enumerate(faces)]
    results = []
    for given in (faces, moved):
        table = spark.createDataFrame([(f,) for f in given], "points array<struct<x:int,y:int>>")
        monkeypatch.setattr(LM, "annotations", lambda *_: table)
        results.append([(r.point, round(r.mean_u, 9), round(r.mean_v, 9), r.partner, r.mutual) for r in LM.mirror_point_map(spark, "").orderBy("point").collect()])
    assert results[0] == results[1] and [r[3:] for r in results[0]] == [(1, True), (0, True), (3, True), (2, True)]
    monkeypatch.setattr(LM, "annotations", lambda *_: table.limit(0))
    assert LM.mirror_point_map(spark, "").count() == 0
