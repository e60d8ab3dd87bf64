"""Training and validation parts of tables that have an explicit order key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators import ordering
from skein.sources.tables import load

ORDER_KEYS = {"perf_lists": "row_id", "feature_vectors": "vec_id", "regression_rows": "row_id"}
TRAIN_SHARE = 0.8


def ordered_split(spark: SparkSession, root: str) -> DataFrame:
    """Position and part ('train' or 'val') of every row of three tables, each split by its own key."""
    parts = []
    for table, key in ORDER_KEYS.items():
        rows = load(spark, root, table).select(F.lit(table).alias("source"), F.col(key).cast("long").alias("order_key"))
        parts.append(ordering.ordered_split(rows, ["order_key"], TRAIN_SHARE, position="position"))
    return reduce(DataFrame.unionByName, parts)
