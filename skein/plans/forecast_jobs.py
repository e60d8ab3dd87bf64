"""Trend forecasting over the half-yearly performance lists in ``perf_lists``.

Raw rows carry a list name, a period text ``MM/YYYY`` and three measures.
``perf_series_load`` validates periods, keeps the latest report per list and
period, and unpivots to one value per (list, period, measure); every other
job starts from that long table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.context import path_exists, work_dir
from skein.operators import forecast as FC
from skein.sources.tables import load

BASE_YEAR = 1993
MEASURES = (("rank1", "rank1_gflops"), ("rank500", "rank500_gflops"), ("sum", "sum_gflops"))
STEP = 6
HORIZON = 10
LATEST = 3
# Stand-in network weights for the forward-pass job: w1_j = (j - 4.5)/4,
# b1_j = 0.1 j - 0.45, w2_j = +0.3 for even j and -0.3 for odd j, b2 = 0.05.
STANDIN_W1 = [(j - 4.5) / 4 for j in range(10)]
STANDIN_B1 = [0.1 * j - 0.45 for j in range(10)]
STANDIN_W2 = [0.3 if j % 2 == 0 else -0.3 for j in range(10)]
STANDIN_B2 = 0.05


def latest_reports(rows: DataFrame) -> DataFrame:
    """The valid row with the largest row_id per (list_name, t)."""
    return (rows.groupBy("list_name", "t")
            .agg(F.max_by(F.struct("row_id", *[c for _, c in MEASURES]), "row_id").alias("r"))
            .select("list_name", "t", "r.*"))


def to_long(reports: DataFrame) -> DataFrame:
    """One row per (list_name, t, measure) with a non-null value."""
    stacked = reports.select("list_name", "t", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(c).alias("value")) for m, c in MEASURES])).alias("m"))
    return (stacked.select("list_name", "t", "m.measure", "m.value")
            .where(F.col("value").isNotNull()))


def merge_reports(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge new valid reports into stored ones; the larger row_id wins per list and period."""
    both = incoming if existing is None else existing.unionByName(incoming)
    return latest_reports(both)


def valid_rows(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    raw = load(spark, root, "perf_lists").withColumn("t", FC.month_index(F.col("data"), BASE_YEAR))
    return raw.where(F.col("t").isNotNull()), raw.where(F.col("t").isNull())


def series(spark: SparkSession, root: str) -> DataFrame:
    """The long table: latest report per list and period, unpivoted."""
    valid, _ = valid_rows(spark, root)
    return to_long(latest_reports(valid.select("row_id", "list_name", "t", *[c for _, c in MEASURES])))


MERGE_BUCKETS = 64


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64("list_name"), F.lit(MERGE_BUCKETS)).cast("int")


def perf_series_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validate periods, quarantine bad rows, keep latest reports, merge into the long table.

    The report and long tables under ``out_dir`` are partitioned by a hash
    bucket of the list name.  A load reads only the stored buckets its rows
    touch, merges them with the new rows (the larger row_id wins per list and
    period), stages the result and replaces just those buckets with a dynamic
    partition overwrite, so a later report replaces the stored value and
    untouched lists are never rewritten.
    """
    out = out_dir or work_dir(spark, "perf_series_load")
    valid, bad = valid_rows(spark, root)
    bad.drop("t").write.mode("append").parquet(f"{out}/quarantine")
    incoming = valid.select("row_id", "list_name", "t", *[c for _, c in MEASURES]).withColumn("bucket", _bucket())
    existing = None
    if path_exists(spark, f"{out}/reports"):
        touched = incoming.select("bucket").distinct()
        existing = spark.read.parquet(f"{out}/reports").join(F.broadcast(touched), "bucket", "left_semi")
    merged = merge_reports(existing.drop("bucket") if existing is not None else None,
                           incoming.drop("bucket")).withColumn("bucket", _bucket())
    stage = work_dir(spark, "perf_series_load_stage")
    merged.write.partitionBy("bucket").parquet(f"{stage}/reports")
    staged = spark.read.parquet(f"{stage}/reports")
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(f"{out}/reports"))
    long = to_long(staged.drop("bucket")).withColumn("bucket", _bucket())
    (long.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(f"{out}/series"))
    return spark.read.parquet(f"{out}/series").drop("bucket")


def scaled(spark: SparkSession, root: str) -> DataFrame:
    s = series(spark, root).where(F.col("value") > 0)
    return FC.standard_scale(s, ["list_name", "measure"])


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """Per list and measure: log, then population z-score of values and of t."""
    return scaled(spark, root).select("list_name", "measure", "t", "scaled", "mean", "sd", "t_scaled")


def future_periods(s: DataFrame) -> DataFrame:
    last = s.groupBy("list_name").agg(F.max("t").alias("last"))
    return last.select(
        "list_name",
        F.explode(F.sequence(F.col("last") + STEP, F.col("last") + STEP * HORIZON, F.lit(STEP))).alias("t")
    ).withColumn("year", F.lit(float(BASE_YEAR)) + F.col("t") / F.lit(12.0))


def future_grid(spark: SparkSession, root: str) -> DataFrame:
    """Ten future half-year periods after each list's last one."""
    return future_periods(series(spark, root))


def mlp_predict(spark: SparkSession, root: str) -> DataFrame:
    """Forward pass of the stand-in 1-10-1 network over every scaled point."""
    return scaled(spark, root).select(
        "list_name", "measure", "t",
        FC.mlp_forward(F.col("t_scaled"), STANDIN_W1, STANDIN_B1, STANDIN_W2, STANDIN_B2).alias("prediction"))


def perf_latest_points(spark: SparkSession, root: str) -> DataFrame:
    """The three newest periods per list and measure."""
    w = Window.partitionBy("list_name", "measure").orderBy(F.col("t").desc())
    return (series(spark, root).withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= LATEST)
            .select("list_name", "measure", F.col("rank").cast("int"), "t", "value"))


def mlp_fit(spark: SparkSession, root: str) -> DataFrame:
    """One 1-10-1 ReLU network per series (Adam, rate 0.05, 200 epochs): weights and losses."""
    return FC.fit_mlp(scaled(spark, root), ["list_name", "measure"])


def perf_forecast(spark: SparkSession, root: str) -> DataFrame:
    """History and ten future periods per series, predicted and mapped back to GFlop/s.

    Steps: month index, log, population z-score, per-series network fit,
    forward pass on history and future scaled times, inversion ``exp(p*sd + mean)``.
    """
    sc = scaled(spark, root)
    fits = FC.fit_mlp(sc, ["list_name", "measure"])
    stats = sc.groupBy("list_name", "measure").agg(
        F.first("mean").alias("mean"), F.first("sd").alias("sd"),
        F.avg(F.col("t").cast("double")).alias("t_mean"),
        F.stddev_pop(F.col("t").cast("double")).alias("t_sd"))
    stats = stats.withColumn("t_sd", F.when(F.col("t_sd") == 0, 1.0).otherwise(F.col("t_sd")))
    hist = sc.select("list_name", "measure", "t", F.col("value").alias("actual"), F.lit("history").alias("kind"))
    fut = (future_periods(sc).join(sc.select("list_name", "measure").distinct(), "list_name")
           .select("list_name", "measure", "t", F.lit(None).cast("double").alias("actual"),
                   F.lit("future").alias("kind")))
    pts = hist.unionByName(fut).join(stats, ["list_name", "measure"]).join(fits, ["list_name", "measure"])
    x = (F.col("t") - F.col("t_mean")) / F.col("t_sd")
    pred = FC.mlp_forward_columns(x, F.col("w1"), F.col("b1"), F.col("w2"), F.col("b2"))
    return pts.select(
        "list_name", "measure", "t", (F.lit(float(BASE_YEAR)) + F.col("t") / 12.0).alias("year"), "kind",
        "actual", F.exp(pred * F.col("sd") + F.col("mean")).alias("forecast"))
