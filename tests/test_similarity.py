"""Joins of two vector tables against comparing every pair."""

import numpy as np
import pytest
from skein.operators.similarity import most_differing, similar_pairs


def tables(spark):
    """Made-up vectors: near ones across and inside the tables, and one direction that most rows share."""
    draw = np.random.default_rng(8)
    centres = draw.standard_normal((12, 16))
    near = lambda n: [(centres[i % 12] + 0.15 * draw.standard_normal(16)).tolist() for i in range(n)]
    hot = lambda n: [(centres[0] * (1 + i % 3)).tolist() for i in range(n)]
    left, right = near(80) + hot(50) + [[0.0] * 16], near(60) + hot(40) + [[0.0] * 16]
    frame = lambda rows, low: spark.createDataFrame([(low + i, r, "x") for i, r in enumerate(rows)], "id long, v array<double>, norm string")
    return np.array(left), np.array(right), frame(left, 0), frame(right, 1000)


def test_sketch_bound():
    assert most_differing(256, np.arccos(0.95)) < 80
    with pytest.raises(ValueError):
        similar_pairs(None, None, None, 1.5, "id", "v")
