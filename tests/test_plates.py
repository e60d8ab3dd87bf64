"""Plate geometry, text and mask operators on worked cases and a brute-force fill."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skein.functions import geometry as G
from skein.functions import text as X
from skein.plans import plate_jobs as PJ
from tests.conftest import data_folder

QUAD = [[10, 40], [100, 10], [12, 8], [104, 44]]


def test_bounds_order_and_rectified_size(spark):
    df = spark.createDataFrame([(QUAD,)], "q array<array<int>>")
    r = df.select(G.bounds(F.col("q")).alias("b"), G.order_corners(F.col("q")).alias("o")).first()
    assert tuple(r["b"]) == (10, 8, 104, 44)
    assert r["o"] == [[12, 8], [100, 10], [104, 44], [10, 40]]
    s = df.select(G.rectified_size(G.order_corners(F.col("q"))).alias("s")).first()["s"]
    assert (s["rect_width"], s["rect_height"]) == (94, 34)


def test_label_encoding_and_decoding_worked_cases(spark):
    df = spark.createDataFrame([("AB1?",)], "t string")
    assert df.select(X.label_encode(F.col("t"), "AB1").alias("l")).first()["l"] == [1, 2, 3, 0]
    steps = [0, 1, 1, 0, 1, 2, 2, 3]
    logits = [[1.0 if c == k else 0.0 for c in range(4)] for k in steps]
    lg = spark.createDataFrame([(logits,)], "l array<array<double>>")
    assert lg.select(X.ctc_greedy_decode(F.col("l"), "AB1").alias("t")).first()["t"] == "AAB1"
    blank = spark.createDataFrame([([[1.0, 0.0]] * 5,)], "l array<array<double>>")
    assert blank.select(X.ctc_greedy_decode(F.col("l"), "AB1").alias("t")).first()["t"] == ""


@pytest.mark.parametrize("text,ok", [("A123BC77", True), ("A123BC777", True), ("a123bc77", False),
                                     ("A 123 BC77", False), ("A123BC7", False), ("Z123BC77", False), ("", False)])
def test_plate_format(spark, text, ok):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(X.matches_plate_format(F.col("t"))).first()[0] is ok


def inside(quad, x, y):
    crossings = 0
    for k in range(len(quad)):
        (x0, y0), (x1, y1) = quad[k], quad[(k + 1) % len(quad)]
        if min(y0, y1) <= y < max(y0, y1):
            cx = x0 + (y - y0) * (x1 - x0) / (y1 - y0)
            if cx > x:
                crossings += 1
    return crossings % 2 == 1


def runs_of(pixels):
    out = []
    for x in sorted(pixels):
        if out and out[-1][1] + 1 == x:
            out[-1][1] = x
        else:
            out.append([x, x])
    return [tuple(r) for r in out]


def test_detection_targets_match_brute_force_fill(spark):
    plates = PJ.plates(spark, data_folder("sf0.01")).collect()
    got = {}
    for r in PJ.detection_targets(spark, data_folder("sf0.01")).collect():
        got[(r["file"], r["plate_idx"], r["y"])] = [(s["x_start"], s["x_end"]) for s in r["runs"]]
    expected = {}
    for p in plates:
        quad = [tuple(c) for c in p["box"]]
        ys = [c[1] for c in quad]
        xs = [c[0] for c in quad]
        for y in range(max(min(ys), 0), max(ys) + 1):
            px = [x for x in range(0, max(xs) + 2) if inside(quad, x, y)]
            if px:
                expected[(p["file"], p["plate_idx"], y)] = runs_of(px)
    assert got == expected


def test_plates_text_order_and_empty_images(spark):
    rows = PJ.plate_text_recognition(spark, data_folder("odd")).collect()
    files = {r["file"] for r in spark.read.parquet(f"{data_folder('odd')}/detections.parquet").collect()}
    assert {r["file"] for r in rows} == files
    for r in rows:
        if r["plates"] == 0:
            assert r["plates_text"] == ""


def test_detection_records_include_images_without_plates(spark, scratch):
    PJ.plate_detection_export(spark, data_folder("odd"), scratch)
    rec = spark.read.json(f"{scratch}/records")
    files = spark.read.parquet(f"{data_folder('odd')}/detections.parquet").select("file").distinct().count()
    assert rec.count() == files
