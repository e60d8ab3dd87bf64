"""Linear regression by full-batch gradient descent, as ``pyspark.ml`` stages.

The squared-error gradient at (w, b) depends on the data only through
``n, sum x, sum y, sum x x^T, sum x y``.  ``GDLinearRegression`` therefore makes
one pass (a matrix of sums per partition, merged row by row) and runs
the ``maxIter`` descent steps on those sums on the driver.  The steps are the
plain ones: ``w <- w - stepSize * mean(x e)``, ``b <- b - stepSize * mean(e)``
with ``e = x.w + b - y``, starting from zero, with a real intercept added once.

``GDLinearRegressionModel`` predicts with an unrolled Catalyst expression and
can be registered as a SQL function with the same arithmetic.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasLabelCol, HasMaxIter, HasOutputCol, HasStepSize
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions import vectors as V


def finite_array(c: Column | str) -> Column:
    """True when every element is non-null and finite."""
    c = F.col(c) if isinstance(c, str) else c
    return F.forall(c, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))


class _LinRegParams(HasInputCol, HasOutputCol, HasLabelCol, HasStepSize, HasMaxIter):
    numFeatures = Param(Params._dummy(), "numFeatures", "feature count (0 = from data)",
                        typeConverter=TypeConverters.toInt)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(inputCol="features", outputCol="prediction", labelCol="label",
                         stepSize=0.01, maxIter=101, numFeatures=0)


class GDLinearRegression(Estimator, _LinRegParams, MLReadable, MLWritable):
    """Estimator over a features column of arrays or ML vectors and a double label."""

    @keyword_only
    def __init__(self, *, inputCol: str = "features", outputCol: str = "prediction",
                 labelCol: str = "label", stepSize: float = 0.01, maxIter: int = 101,
                 numFeatures: int = 0) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def setInputCol(self, v: str):
        return self._set(inputCol=v)

    def setOutputCol(self, v: str):
        return self._set(outputCol=v)

    def setLabelCol(self, v: str):
        return self._set(labelCol=v)

    def setStepSize(self, v: float):
        return self._set(stepSize=v)

    def setMaxIter(self, v: int):
        return self._set(maxIter=v)

    def _dimension(self, dataset: DataFrame) -> int:
        d = self.getOrDefault(self.numFeatures)
        if d:
            return d
        row = (dataset.select(F.size(self.getInputCol()).alias("d"))
               .where(F.col(self.getInputCol()).isNotNull()).limit(1).collect())
        if not row:
            raise ValueError("cannot fit: no training row")
        return int(row[0]["d"])

    def _fit(self, dataset: DataFrame) -> "GDLinearRegressionModel":
        dataset = dataset.withColumn(self.getInputCol(), V.as_array(dataset, self.getInputCol()))
        d = self._dimension(dataset)
        stats = sufficient_statistics(dataset, self.getInputCol(), self.getLabelCol(), d)
        if stats["n"] == 0:
            raise ValueError("cannot fit: no valid training row")
        w, b = descend(stats, self.getStepSize(), self.getMaxIter())
        model = GDLinearRegressionModel(weights=list(w), intercept=float(b), rows=int(stats["n"]))
        self._copyValues(model)
        return model

    def write(self) -> MLWriter:
        return _MetadataWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return DefaultParamsReader(cls)


def sufficient_statistics(df: DataFrame, features: str, label: str, d: int) -> dict:
    """One pass over the rows: n, sum x, sum y, sum x x^T, sum x y.

    With a label and a 1 appended to each vector, all of them are entries of one matrix of d + 2 rows.  Every
    partition sums its rows' products into such a matrix; its rows are then added up in as many groups.
    Rows without a vector or a label are left out.
    """
    def products(batches):
        total = np.zeros((d + 2, d + 2))
        for batch in batches:
            x = batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(-1, d)
            rows = np.column_stack([x, batch["y"].to_numpy(zero_copy_only=False), np.ones(len(x))])
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(range(d + 2), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], names=["at", "sums"])

    def added(table: pa.Table) -> pa.Table:
        sums = table["sums"].combine_chunks().flatten().to_numpy().reshape(-1, d + 2).sum(0)
        return pa.table([table["at"][:1].combine_chunks(), pa.array([sums], pa.list_(pa.float64()))], names=["at", "sums"])

    schema = "at int, sums array<double>"
    rows = df.select(F.col(features).alias("x"), F.col(label).cast("double").alias("y")).dropna()
    found = {r["at"]: r["sums"] for r in rows.mapInArrow(products, schema).groupBy("at").applyInArrow(added, schema).collect()}
    m = np.array([found.get(i, np.zeros(d + 2)) for i in range(d + 2)])
    return {"n": int(m[-1, -1]), "sy": m[-1, d], "sx": m[-1, :d], "sxy": m[d, :d], "sxx": m[:d, :d]}


def descend(stats: dict, step: float, iters: int, w0=None, b0: float = 0.0):
    """``iters`` full-batch gradient steps computed from the sufficient statistics."""
    n, sx, sy, sxx, sxy = stats["n"], stats["sx"], stats["sy"], stats["sxx"], stats["sxy"]
    w = np.zeros(len(sx)) if w0 is None else np.asarray(w0, dtype=float)
    b = float(b0)
    for _ in range(iters):
        grad_w = (sxx @ w + sx * b - sxy) / n
        grad_b = (float(sx @ w) + n * b - sy) / n
        w = w - step * grad_w
        b = b - step * grad_b
        if not (np.all(np.isfinite(w)) and math.isfinite(b)):
            raise FloatingPointError("gradient descent diverged; scale the features or lower stepSize")
    return w, b


def gradient(df: DataFrame, features: str, label: str, weights, intercept: float) -> DataFrame:
    """One row: mean gradient of the squared error at fixed parameters, and the row count.

    ``grad[i] = mean(x_i * e)``, ``grad_intercept = mean(e)``, ``e = x.w + b - y``;
    exact means computed by Spark's partial and final aggregation.
    """
    d = len(weights)
    e = V.dot_literal(features, weights) + F.lit(float(intercept)) - F.col(label)
    return (df.select(*[(F.get(F.col(features), i) * e).alias(f"g{i}") for i in range(d)], e.alias("e"))
            .agg(*[F.avg(f"g{i}").alias(f"g{i}") for i in range(d)],
                 F.avg("e").alias("grad_intercept"), F.count(F.lit(1)).alias("rows"))
            .select(F.array(*[F.col(f"g{i}") for i in range(d)]).alias("grad"),
                    "grad_intercept", F.col("rows").cast("long")))


class GDLinearRegressionModel(Model, _LinRegParams, MLReadable, MLWritable):
    """Weights and intercept; predicts ``x.w + b`` as a double."""

    def __init__(self, weights=None, intercept: float = 0.0, rows: int = 0) -> None:
        super().__init__()
        self.weights = [float(v) for v in (weights or [])]
        self.intercept = float(intercept)
        self.rows = int(rows)

    def setInputCol(self, v: str):
        return self._set(inputCol=v)

    def setOutputCol(self, v: str):
        return self._set(outputCol=v)

    def predict_column(self, features: Column | str) -> Column:
        c = F.col(features) if isinstance(features, str) else features
        d = len(self.weights)
        ok = c.isNotNull() & (F.size(c) == d) & finite_array(c)
        pred = V.dot_literal(c, self.weights) + F.lit(self.intercept)
        return F.when(ok, pred).cast("double")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), self.predict_column(V.as_array(dataset, self.getInputCol())))

    def copy(self, extra=None):
        that = super().copy(extra)
        that.weights, that.intercept, that.rows = list(self.weights), self.intercept, self.rows
        return that

    def register_sql_function(self, spark: SparkSession, name: str) -> None:
        """``name(x1, ..., xd)`` in SQL returns the same double as ``transform``."""
        args = ", ".join(f"x{i + 1} DOUBLE" for i in range(len(self.weights)))
        body = " + ".join(f"x{i + 1} * CAST('{w!r}' AS DOUBLE)" for i, w in enumerate(self.weights))
        body += f" + CAST('{self.intercept!r}' AS DOUBLE)"
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({args}) RETURNS DOUBLE RETURN {body}")

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader(cls)


class _MetadataWriter(MLWriter):
    def __init__(self, instance) -> None:
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession.sparkContext)


class _ModelWriter(_MetadataWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        m = self.instance
        (self.sparkSession.createDataFrame([(m.weights, m.intercept, m.rows)],
                                           "weights array<double>, intercept double, rows long")
         .coalesce(1).write.mode("overwrite").parquet(f"{path}/data"))


class _ModelReader(MLReader):
    def __init__(self, cls) -> None:
        super().__init__()
        self.cls = cls

    def load(self, path: str):
        meta = DefaultParamsReader.loadMetadata(path, self.sparkSession.sparkContext)
        r = self.sparkSession.read.parquet(f"{path}/data").collect()[0]
        model = self.cls(weights=list(r["weights"]), intercept=r["intercept"], rows=r["rows"])
        model._resetUid(meta["uid"])
        DefaultParamsReader.getAndSetParams(model, meta)
        return model
