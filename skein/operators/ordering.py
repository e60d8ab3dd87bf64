"""Global positions and running totals without a single-partition window.

``running_totals`` numbers the rows of each group in a given order and keeps
inclusive running sums, for groups of any size.  The table is range-partitioned
on (group, order); each range computes local positions and sums with a window
over its own rows; the per-range totals (one row per range and group, a table
the size of the partition count) give each range its starting offsets.  No
group is ever gathered into a single task.  The range-partitioned rows are
checkpointed to the session's shared checkpoint folder before use.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.context import checkpoint_root


def running_totals(df: DataFrame, by: Sequence[str], order: Sequence[Column | str],
                   sums: Mapping[str, Column] | None = None,
                   partitions: int | None = None) -> DataFrame:
    """Adds ``_pos`` (0-based position within ``by`` in ``order``) and inclusive running sums.

    ``order`` must be a total order within each group (break ties explicitly).
    Each entry of ``sums`` names an output column holding the inclusive running
    sum of the given expression.
    """
    sums = dict(sums or {})
    spark = df.sparkSession
    checkpoint_root(spark)  # the shared folder checkpoint() writes to
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    keyed = df
    for name, expr in sums.items():
        keyed = keyed.withColumn(f"_v_{name}", expr.cast("double"))
    # Range bounds come from sampling; materialise the partitioned rows once so
    # the local pass and the per-range totals see the very same ranges.
    ranged = (keyed.repartitionByRange(n, *[F.col(b) for b in by], *order_cols)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    local_w = (Window.partitionBy("_pid", *by).orderBy(*order_cols)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumn("_lpos", F.row_number().over(
        Window.partitionBy("_pid", *by).orderBy(*order_cols)) - 1)
    for name in sums:
        local = local.withColumn(f"_l_{name}", F.sum(f"_v_{name}").over(local_w))
    totals = ranged.groupBy("_pid", *by).agg(
        F.count(F.lit(1)).alias("_cnt"), *[F.sum(f"_v_{n_}").alias(f"_t_{n_}") for n_ in sums])
    before = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid", *by,
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off_cnt"),
        *[F.coalesce(F.sum(f"_t_{n_}").over(before), F.lit(0.0)).alias(f"_off_{n_}") for n_ in sums])
    out = local.join(offsets, ["_pid", *by], "left")
    out = out.withColumn("_pos", (F.col("_lpos") + F.col("_off_cnt")).cast("long"))
    for name in sums:
        out = out.withColumn(name, F.col(f"_l_{name}") + F.col(f"_off_{name}"))
    drop = ["_pid", "_lpos", "_off_cnt", *[f"_{p}_{n_}" for n_ in sums for p in ("v", "l", "off")]]
    return out.drop(*drop)


def ordered_split(df: DataFrame, order: Sequence[Column | str], fraction: float = 0.8,
                  label: str = "split", position: str | None = None) -> DataFrame:
    """Label rows 'train' or 'val' by 1-based position i in ``order``: train when i < floor(fraction*N).

    ``position`` names a column that gets i.
    """
    import math
    n = df.count()
    cut = math.floor(fraction * n)
    ranked = running_totals(df, [], order)
    if position:
        ranked = ranked.withColumn(position, F.col("_pos") + 1)
    return ranked.withColumn(label, F.when(F.col("_pos") + 1 < cut, "train").otherwise("val")).drop("_pos")


def head_tail(df: DataFrame, order: Sequence[Column | str], n: int, last: bool = False) -> DataFrame:
    """The first (or last) ``n`` rows in ``order``; Spark keeps a top-n per partition and merges."""
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    if last:
        cols = [c.desc() for c in cols]
    return df.orderBy(*cols).limit(n)
