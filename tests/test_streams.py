"""Streaming jobs: arrival in several files and batches, repeats across batches, restarts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from skein.plans import blackjack_jobs as B
from skein.plans import plate_jobs as PJ
from skein.sources.schemas import SCHEMAS
from skein.streaming import detection_stream, hand_stream
from tests.compare import assert_same
from tests.conftest import data_folder


def split_into_files(table: str, folder: str, order: str, parts: int, source: str) -> list[str]:
    """Write the table's rows in ``order`` as ``parts`` files; return their paths in arrival order."""
    t = pq.read_table(os.path.join(data_folder(source), f"{table}.parquet"))
    t = t.sort_by(order) if order else t
    n = t.num_rows
    paths = []
    for i in range(parts):
        chunk = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        paths.append(path)
        pq.write_table(chunk, path + ".tmp")
    return paths


def release(paths):
    for i, p in enumerate(paths):
        os.replace(p + ".tmp", p)
        os.utime(p, (1_700_000_000 + i, 1_700_000_000 + i))


def run_in_two_rounds(job, spark, table, order, scratch, source="odd", parts=4):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    paths = split_into_files(table, src, order, parts, source)
    release(paths[: parts // 2])
    out = os.path.join(scratch, "out")
    job(spark, data_folder(source), out_dir=out, source_dir=src, glob="part-*.parquet", max_files_per_trigger=1)
    release(paths[parts // 2:])
    return job(spark, data_folder(source), out_dir=out, source_dir=src, glob="part-*.parquet",
               max_files_per_trigger=1)


def test_policy_value_stream_equals_batch(spark, scratch):
    got = run_in_two_rounds(hand_stream.policy_value_stream, spark, "hand_steps", "ts", scratch)
    want = B.blackjack_policy_value(spark, data_folder("odd"))
    assert_same(got.toPandas(), want.toPandas(), ["policy"])


def test_policy_value_stream_restart_adds_nothing(spark, scratch):
    out = os.path.join(scratch, "out")
    first = hand_stream.policy_value_stream(spark, data_folder("odd"), out_dir=out).toPandas()
    again = hand_stream.policy_value_stream(spark, data_folder("odd"), out_dir=out).toPandas()
    assert_same(again, first, ["policy"])


def test_detection_stream_equals_batch(spark, scratch):
    got = run_in_two_rounds(detection_stream.detection_stream_export, spark, "detections", "scored_at", scratch,
                            parts=3)
    want = PJ.plate_detection_export(spark, data_folder("odd"), os.path.join(scratch, "batch"))
    assert_same(got.toPandas(), want.toPandas(), ["file", "det_idx"])


@pytest.mark.parametrize("delta", [[("a", 1, 1.0)], [("a", 1, 1.0), ("a", -1, -1.0), ("b", 1, -1.0)]])
def test_policy_values_from_contributions(spark, delta):
    df = spark.createDataFrame(delta, hand_stream.DELTA_SCHEMA)
    got = {r["policy"]: (r["hands"], r["mean_return"]) for r in hand_stream.policy_values(df).collect()}
    totals = {}
    for p, h, r in delta:
        a, b = totals.get(p, (0, 0.0))
        totals[p] = (a + h, b + r)
    assert got == {p: (h, r / h) for p, (h, r) in totals.items() if h > 0}


def test_late_steps_replace_what_a_hand_counted_for(spark, scratch):
    """Made-up hands: a second file repeats a step, completes one hand and breaks another."""
    row = lambda i, hand, step, done, reward: {"step_id": i, "episode_id": hand, "step": step, "done": done, "reward": reward, "policy": "p"}
    files = [[row(1, 1, 0, True, 1.0), row(2, 2, 0, False, 0.0)], [row(3, 1, 2, False, 0.0), row(2, 2, 0, False, 0.0), row(4, 2, 1, True, -1.0)]]
    want = [("p", 1, 1.0), ("p", 1, -1.0)]
    schema = SCHEMAS["hand_steps"]
    for rows, result in zip(files, want):
        spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in/hand_steps.parquet")
        found = hand_stream.policy_value_stream(spark, f"{scratch}/in", out_dir=f"{scratch}/out")
        assert [tuple(r) for r in found.select("policy", "hands", "mean_return").collect()] == [result]
