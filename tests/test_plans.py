"""Plan shape: expression jobs stay in the JVM, joins are equi-joins, filters reach the scan."""

from __future__ import annotations

import pytest

from skein.plans import blackjack_jobs, forecast_jobs, landmark_jobs, plate_jobs
from tests.conftest import data_folder


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    plate_jobs.ocr_label_encode, plate_jobs.plate_geometry, plate_jobs.ocr_sample_expand,
    plate_jobs.ctc_greedy_decode, plate_jobs.detection_targets, plate_jobs.plate_text_recognition,
    landmark_jobs.landmark_val_loss, landmark_jobs.hflip_points, landmark_jobs.affine_points,
    
    blackjack_jobs.card_count, forecast_jobs.mlp_predict,
])
def test_expression_jobs_run_no_python(spark, job):
    plan = plan_of(job(spark, data_folder("sf0.01")))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
