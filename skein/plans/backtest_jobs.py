"""How far the performance forecasts can be trusted, and when they reach the milestones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.context import work_dir
from skein.operators import forecast as FC
from skein.operators.scaling import fit_scaler, restore, scale
from skein.plans.forecast_jobs import BASE_YEAR, HORIZON, perf_forecast, series

SERIES = ["list_name", "measure"]
LEAST_ROWS = 20
GOALS = {"rank1": 1e9, "rank500": 1e7}         # GFlop/s: 1 EFlop/s and 10 PFlop/s


def forecast_backtest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Forecasts of the last ten periods of every series from the earlier ones, next to what came.

    The scaling figures of the histories are saved under ``out_dir``; the held-out periods are scaled and
    restored with the saved ones.  A straight line through the logarithms of the history is the yardstick.
    """
    out = out_dir or work_dir(spark, "forecast_backtest")
    rows = series(spark, root).where((F.col("value") > 0) & (F.col("value") < float("inf")))
    newest = F.row_number().over(Window.partitionBy(*SERIES).orderBy(F.col("t").desc()))
    rows = rows.select("*", newest.alias("newest"), F.count("*").over(Window.partitionBy(*SERIES)).alias("rows")).where(F.col("rows") >= LEAST_ROWS)
    past, held = (rows.where(part).select(*SERIES, "t", "value") for part in (F.col("newest") > HORIZON, F.col("newest") <= HORIZON))
    fit_scaler(past, SERIES).write.mode("overwrite").parquet(f"{out}/figures")
    figures = spark.read.parquet(f"{out}/figures")
    networks = FC.fit_mlp(scale(past, figures, SERIES), SERIES)
    lines = past.groupBy(*SERIES).agg(F.regr_slope(F.ln("value"), F.col("t")).alias("slope"), F.regr_intercept(F.ln("value"), F.col("t")).alias("start"))
    network = FC.mlp_forward_columns(F.col("t_scaled"), F.col("w1"), F.col("b1"), F.col("w2"), F.col("b2"))
    found = scale(held, figures, SERIES).join(networks, SERIES).join(lines, SERIES).select(
        *SERIES, "t", F.col("value").alias("actual"), restore(network).alias("forecast"), F.exp(F.col("start") + F.col("slope") * F.col("t")).alias("trend"))
    error = lambda c: F.abs(F.ln(c) - F.ln("actual")).alias(f"{c}_error")
    return found.select("*", error("forecast"), error("trend"))


def performance_milestones(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """When the first system of each list reaches 1 EFlop/s and the last one 10 PFlop/s, observed or forecast.

    The forecasts behind it are written to ``forecasts`` under ``out_dir``.
    """
    out = out_dir or work_dir(spark, "performance_milestones")
    perf_forecast(spark, root).where(F.col("measure").isin(*GOALS)).write.mode("overwrite").parquet(f"{out}/forecasts")
    goal = F.when(F.col("measure") == "rank1", GOALS["rank1"]).otherwise(GOALS["rank500"])
    first = lambda value: F.min(F.when(F.col(value) >= goal, F.col("t")))
    seen = series(spark, root).where(F.col("measure").isin(*GOALS)).groupBy(*SERIES).agg(first("value").alias("observed_t"))
    ahead = spark.read.parquet(f"{out}/forecasts").where("kind = 'future'").groupBy(*SERIES).agg(first("forecast").alias("ahead"))
    found = seen.join(ahead, SERIES, "left").select(*SERIES, "observed_t", F.when(F.col("observed_t").isNull(), F.col("ahead")).alias("forecast_t"))
    return found.select("*", (BASE_YEAR + F.coalesce("observed_t", "forecast_t") / F.lit(12.0)).alias("year"))
