"""Range-partitioned prefix sums against plain windows, with one group holding a third of the rows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from skein.operators.ordering import running_totals


def test_prefix_sums_with_a_hot_group(spark):
    n = 3000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 97).cast("string")).alias("g"),
        (F.col("id") * 7919 % n).alias("o"), (F.col("id") % 5 - 2).cast("double").alias("v"))
    got = running_totals(df, ["g"], ["o"], {"cum": F.col("v")}, partitions=16)
    w = Window.partitionBy("g").orderBy("o")
    want = df.select("g", "o", (F.row_number().over(w) - 1).alias("p"),
                     F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("c"))
    j = got.join(want, ["g", "o"])
    assert j.count() == n
    assert j.where((F.col("_pos") != F.col("p")) | (F.col("cum") != F.col("c"))).count() == 0
    # The hot group is spread over several ranges rather than one task.
    hot = df.where("g = 'hot'").repartitionByRange(16, "g", "o").select(F.spark_partition_id().alias("pid"))
    assert hot.distinct().count() > 1
