"""Linear regression over ``regression_rows``, and over the performance lists.

Training rows have split 'train' and a ``packed`` array of exactly four
finite values: three features, then the label.  Test rows carry the three
features only.  Repeated values under different row ids each count.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.context import work_dir
from skein.operators.regression import (
    GDLinearRegression,
    GDLinearRegressionModel,
    finite_array,
    gradient,
)
from skein.plans.forecast_jobs import scaled
from skein.sources.tables import load

N_FEATURES = 3
STEP_SIZE = 0.01
MAX_ITER = 101
SQL_FUNCTION = "linreg_predict"


def _valid_train() -> F.Column:
    p = F.col("packed")
    return p.isNotNull() & (F.size(p) == N_FEATURES + 1) & finite_array(p)


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Valid training rows as ``features`` (3 doubles) and ``label``."""
    return (load(spark, root, "regression_rows")
            .where((F.col("split") == "train") & _valid_train())
            .select("row_id",
                    F.slice("packed", 1, N_FEATURES).alias("features"),
                    F.get(F.col("packed"), N_FEATURES).alias("label")))


def estimator() -> GDLinearRegression:
    return GDLinearRegression(inputCol="features", outputCol="prediction", labelCol="label",
                              stepSize=STEP_SIZE, maxIter=MAX_ITER, numFeatures=N_FEATURES)


def train_and_save(spark: SparkSession, root: str, out: str) -> GDLinearRegressionModel:
    """Quarantine bad training rows, save the estimator, fit, save and reload the model."""
    raw = load(spark, root, "regression_rows").where(F.col("split") == "train")
    raw.where(~F.coalesce(_valid_train(), F.lit(False))).write.mode("overwrite").parquet(f"{out}/quarantine")
    est = estimator()
    est.write().overwrite().save(f"{out}/estimator")
    GDLinearRegression.load(f"{out}/estimator")
    model = est.fit(training_rows(spark, root))
    model.write().overwrite().save(f"{out}/model")
    # The same stage also persists inside a pipeline.
    PipelineModel(stages=[model]).write().overwrite().save(f"{out}/pipeline_model")
    Pipeline(stages=[est]).write().overwrite().save(f"{out}/pipeline")
    reloaded = GDLinearRegressionModel.load(f"{out}/model")
    if reloaded.weights != model.weights or reloaded.intercept != model.intercept:
        raise RuntimeError("reloaded regression model differs from the saved one")
    return reloaded


def linreg_training(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One row: fitted weights, intercept and number of valid training rows."""
    out = out_dir or work_dir(spark, "linreg_training")
    model = train_and_save(spark, root, out)
    return spark.createDataFrame([(model.weights, model.intercept, model.rows)],
                                 "weights array<double>, intercept double, rows long")


def linreg_gradient(spark: SparkSession, root: str) -> DataFrame:
    """Mean gradient at w = (1, 1, 1), b = 0 over all valid training rows."""
    return gradient(training_rows(spark, root), "features", "label", [1.0, 1.0, 1.0], 0.0)


def linreg_scoring(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Predictions for every test row from the saved model, also callable from SQL.

    A test row whose packed array is not exactly three finite values keeps a
    null prediction.  The function ``linreg_predict(x1, x2, x3)`` is registered
    for SQL callers and is checked against the column expression.
    """
    out = out_dir or work_dir(spark, "linreg_scoring")
    train_and_save(spark, root, out)
    model = GDLinearRegressionModel.load(f"{out}/model")
    model.setInputCol("packed")
    test = load(spark, root, "regression_rows").where(F.col("split") == "test").select("row_id", "packed")
    scored = model.transform(test).select("row_id", F.col("prediction").cast("double"))
    scored.write.mode("overwrite").parquet(f"{out}/predictions")
    model.register_sql_function(spark, SQL_FUNCTION)
    return spark.read.parquet(f"{out}/predictions")


def linreg_fit_quality(spark: SparkSession, root: str) -> DataFrame:
    """Training mean squared and mean absolute error of the fitted model."""
    rows = training_rows(spark, root)
    model = estimator().fit(rows)
    e = F.col("prediction") - F.col("label")
    return (model.transform(rows)
            .agg(F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"),
                 F.count(F.lit(1)).cast("long").alias("rows")))


def missing_totals(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Total performance of the lists and periods that report only their first and last system.

    One model over all lists relates the scaled total to the two scaled systems.  It is saved, and the
    reloaded model estimates the missing totals, which the list's own totals scale back.
    """
    out = out_dir or work_dir(spark, "missing_totals")
    rows = scaled(spark, root)
    wide = rows.groupBy("list_name", "t").pivot("measure", ["rank1", "rank500", "sum"]).agg(F.first("scaled"))
    both = VectorAssembler(inputCols=["rank1", "rank500"], outputCol="features").transform(wide.where("rank1 is not null and rank500 is not null"))
    fit = GDLinearRegression(labelCol="sum", outputCol="estimate", stepSize=STEP_SIZE, maxIter=1000, numFeatures=2)
    fit.fit(both.where("sum is not null")).write().overwrite().save(f"{out}/model")
    totals = rows.where("measure = 'sum'").groupBy("list_name").agg(F.first("mean").alias("mean"), F.first("sd").alias("sd"))
    found = GDLinearRegressionModel.load(f"{out}/model").transform(both.where("sum is null")).join(totals, "list_name")
    return found.select("list_name", "t", F.exp(F.col("estimate") * F.col("sd") + F.col("mean")).alias("estimate"))
