"""Readers of the original file formats round-trip the tables."""

from __future__ import annotations

import json
import os

from skein.operators.ordering import head_tail, ordered_split
from skein.plans import plate_jobs as PJ
from skein.sources import formats as FM
from tests.conftest import data_folder


def test_landmark_tsv_keeps_file_order(spark, scratch):
    lines = spark.read.parquet(f"{data_folder('sf0.01')}/landmark_lines.parquet").orderBy("line_no").collect()
    path = os.path.join(scratch, "landmarks.csv")
    with open(path, "w", newline="") as f:
        f.write("\n".join(r["line"].replace("\n", "") for r in lines) + "\n")
    got = FM.landmark_tsv_scan(spark, path).orderBy("line_no").collect()
    assert [g["line"] for g in got] == [r["line"].replace("\n", "") for r in lines]


def test_point_index_scan(spark, scratch):
    path = os.path.join(scratch, "wanted.tsv")
    with open(path, "w") as f:
        f.write("file_name\tpoint_ids\na.jpg\t[1, 2, 3]\nb.jpg\t [4,5] \n")
    got = {r["file_name"]: r["ids"] for r in FM.point_index_scan(spark, path).collect()}
    assert got == {"a.jpg": [1, 2, 3], "b.jpg": [4, 5]}


def test_annotation_json_round_trip(spark, scratch):
    table = spark.read.parquet(f"{data_folder('odd')}/plate_annotations.parquet")
    records = [r.asDict(recursive=True) for r in table.collect()]
    path = os.path.join(scratch, "train.json")
    with open(path, "w") as f:
        json.dump(records, f, indent=1)
    broken, back = FM.annotation_json_scan(spark, path)
    assert broken.count() == 0 and sorted(map(str, back.collect())) == sorted(map(str, table.collect()))


def test_image_file_scan(spark, scratch):
    for i in range(3):
        with open(os.path.join(scratch, f"{i}.jpg"), "wb") as f:
            f.write(bytes([i]) * (i + 1))
    with open(os.path.join(scratch, "notes.txt"), "w") as f:
        f.write("skip")
    got = FM.image_file_scan(spark, scratch, "*.jpg").select("path", "length").collect()
    assert sorted(r["length"] for r in got) == [1, 2, 3]


def test_prediction_store_round_trip(spark, scratch):
    df = spark.read.parquet(f"{data_folder('sf0.001')}/landmark_predictions.parquet").select("file_name", "points")
    back = FM.prediction_store(df, os.path.join(scratch, "preds"))
    assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))


def test_ordered_split_worked_case(spark):
    df = spark.range(1, 11).withColumnRenamed("id", "pos")
    got = {r["pos"]: r["split"] for r in ordered_split(df, ["pos"]).collect()}
    assert [p for p, s in sorted(got.items()) if s == "train"] == list(range(1, 8))


def test_head_tail(spark):
    df = spark.range(100)
    assert [r[0] for r in head_tail(df, ["id"], 3).collect()] == [0, 1, 2]
    assert [r[0] for r in head_tail(df, ["id"], 2, last=True).collect()] == [99, 98]


def test_label_name_lookup(spark):
    dets = spark.createDataFrame([(1,), (2,)], "label int")
    names = spark.createDataFrame([(1, "plate")], "label int, label_name string")
    got = {r["label"]: r["label_name"] for r in PJ.label_name_lookup(dets, names).collect()}
    assert got == {1: "plate", 2: None}
