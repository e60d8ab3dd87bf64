"""Annotation ingest rules on small records built here, with odd rows."""

from __future__ import annotations

from skein.plans import plate_jobs as PJ
from skein.sources.schemas import PLATE_ANNOTATIONS

GOOD = [[10, 40], [100, 10], [12, 8], [104, 44]]


def test_repeats_conflicts_and_invalid_plates(spark):
    # Made-up annotation records for the test.
    recs = [
        ("a.jpg", [{"box": GOOD, "text": "A123BC77"}]),
        ("a.jpg", [{"box": GOOD, "text": "A123BC77"}]),                       # exact repeat
        ("b.jpg", [{"box": GOOD, "text": "B456EK99"}]),
        ("b.jpg", [{"box": GOOD, "text": "B456EK98"}]),                       # conflicting record
        ("c.jpg", [{"box": GOOD[:3], "text": "C1"}, {"box": GOOD, "text": "  "},
                   {"box": [[1, None], [2, 3], [4, 5], [6, 7]], "text": "X"}, {"box": GOOD, "text": "ok"}]),
        ("d.jpg", None),
        ("e.jpg", []),
    ]
    df = spark.createDataFrame(recs, PLATE_ANNOTATIONS)
    kept, conflicting = PJ.annotation_records(df)
    valid, invalid = PJ.plates_of(kept)
    got = sorted((r["file"], r["plate_idx"], r["text"]) for r in valid.collect())
    assert got == [("a.jpg", 0, "A123BC77"), ("c.jpg", 3, "ok")]
    assert {r["file"] for r in conflicting.collect()} == {"b.jpg"}
    assert sorted(r["plate_idx"] for r in invalid.collect()) == [0, 1, 2]
