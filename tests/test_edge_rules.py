"""Inputs at the edge of a rule: near ties, stray white space, shapes outside the image, tables in parts."""

import os

import pytest
from pyspark.sql import functions as F

from skein.functions.text import matches_plate_format
from skein.operators import qlearning as Q
from skein.operators.forecast import month_index
from skein.plans import plate_jobs
from skein.plans.landmark_jobs import regression_loss
from skein.sources.formats import landmark_tsv_scan
from skein.streaming import detection_stream, hand_stream
from tests.compare import assert_same
from tests.conftest import data_folder


def test_values_that_differ_in_the_last_digit_tie(spark):
    q = spark.createDataFrame([("b", 6, 0.28017164572648545), ("b", 4, 0.2801716457264854), ("b", 1, 0.2)], "board string, action int, q double")
    assert Q.greedy(q.drop("q"), q, [], ["board"]).first().action == 4


def test_texts_are_matched_whole(spark):
    row = spark.createDataFrame([("A123BC77\n", "A123BC77", "\t06/2004\n")], "a string, b string, c string").select(
        matches_plate_format(F.col("a")), matches_plate_format(F.col("b")), month_index(F.col("c"))).first()
    assert tuple(row) == (False, True, (2004 - 1993) * 12 + 6)


def test_a_plate_above_the_image_has_no_rows(spark, monkeypatch):
    box = [[0, -20], [10, -20], [10, -10], [0, -10]]
    plates = spark.createDataFrame([("f", 0, box)], "file string, plate_idx int, box array<array<int>>")
    monkeypatch.setattr(plate_jobs, "plates", lambda *_: plates)
    assert plate_jobs.detection_targets(spark, "").count() == 0


def test_a_group_of_nan_predictions_has_no_loss(spark):
    rows = spark.createDataFrame([("r", [float("nan")], [1.0])], "run string, p array<double>, t array<double>")
    assert regression_loss(rows, "p", "t", ["run"]).first().mse is None


def test_lines_follow_file_names(spark, scratch):
    for name, lines in (("a.txt", 2), ("b.txt", 500)):
        with open(os.path.join(scratch, name), "w") as file:
            file.writelines(f"{name} {i:03d}\n" for i in range(lines))
    found = [r.line for r in landmark_tsv_scan(spark, scratch).orderBy("line_no").collect()]
    assert found == sorted(found) and len(found) == 502


@pytest.mark.parametrize("stream, table, key", [
    (hand_stream.policy_value_stream, "hand_steps", ["policy"]),
    (detection_stream.detection_stream_export, "detections", None),
])
def test_streams_read_tables_in_parts(spark, scratch, stream, table, key):
    spark.read.parquet(f"{data_folder('odd')}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    whole, parts = (stream(spark, root).toPandas() for root in (data_folder("odd"), scratch))
    assert len(whole)
    assert_same(parts, whole, key)
