"""Per-series trend forecasting on long tables ``(series..., t, value)``.

* ``month_index``: ``MM/YYYY`` (or ``M/YYYY``) to ``(year - base)*12 + month``.
* ``standard_scale``: optional natural log, then a z-score with the population
  deviation (a zero deviation scales by 1), also for the time index.
* ``mlp_forward``: the 1-10-1 ReLU network as one Catalyst expression.
* ``fit_mlp``: one small network per series with full-batch Adam, run as a
  grouped map; a series is a few dozen points, so each group is small and the
  work spreads over series.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.context import ship_package, spread

PERIOD_PATTERN = r"^([0-9]{1,2})/([0-9]{4})$"


def month_index(period: Column, base_year: int = 1993) -> Column:
    """Null unless the trimmed text reads M/YYYY or MM/YYYY with month 1-12."""
    p = F.regexp_replace(period, r"^\s+|\s+$", "")
    month = F.regexp_extract(p, PERIOD_PATTERN, 1)
    year = F.regexp_extract(p, PERIOD_PATTERN, 2)
    ok = p.rlike(PERIOD_PATTERN)
    m = month.try_cast("int")
    return F.when(ok & (m >= 1) & (m <= 12),
                  (year.try_cast("int") - F.lit(base_year)) * 12 + m)


def standard_scale(df: DataFrame, by: Sequence[str], value: str = "value", t: str = "t",
                   log: bool = True) -> DataFrame:
    """Adds ``scaled``, ``mean``, ``sd`` (the one used) and ``t_scaled`` per group."""
    w = Window.partitionBy(*by)
    v = F.log(F.col(value)) if log else F.col(value)
    out = df.withColumn("_v", v)
    sd = F.stddev_pop("_v").over(w)
    tsd = F.stddev_pop(F.col(t).cast("double")).over(w)
    out = (out.withColumn("mean", F.avg("_v").over(w))
           .withColumn("sd", F.when(sd == 0, F.lit(1.0)).otherwise(sd))
           .withColumn("_tm", F.avg(F.col(t).cast("double")).over(w))
           .withColumn("_tsd", F.when(tsd == 0, F.lit(1.0)).otherwise(tsd)))
    return (out.withColumn("scaled", (F.col("_v") - F.col("mean")) / F.col("sd"))
            .withColumn("t_scaled", (F.col(t) - F.col("_tm")) / F.col("_tsd"))
            .drop("_v", "_tm", "_tsd"))


def mlp_forward(x: Column, w1: Sequence[float], b1: Sequence[float], w2: Sequence[float], b2: float) -> Column:
    """``b2 + sum_j w2_j * max(0, w1_j * x + b1_j)``, summed in j order."""
    acc = F.lit(float(b2))
    for a, b, c in zip(w1, b1, w2):
        acc = acc + F.lit(float(c)) * F.greatest(F.lit(0.0), F.lit(float(a)) * x + F.lit(float(b)))
    return acc


def mlp_forward_columns(x: Column, w1: Column, b1: Column, w2: Column, b2: Column) -> Column:
    """Same forward pass with per-row weight arrays (after a join to fitted weights)."""
    hidden = F.zip_with(F.zip_with(w1, b1, lambda a, b: F.struct(a.alias("a"), b.alias("b"))), w2,
                        lambda ab, c: c * F.greatest(F.lit(0.0), ab["a"] * x + ab["b"]))
    return F.aggregate(hidden, b2, lambda acc, h: acc + h)


FIT_SCHEMA = T.StructType([
    T.StructField("w1", T.ArrayType(T.DoubleType())),
    T.StructField("b1", T.ArrayType(T.DoubleType())),
    T.StructField("w2", T.ArrayType(T.DoubleType())),
    T.StructField("b2", T.DoubleType()),
    T.StructField("losses", T.ArrayType(T.DoubleType())),
    T.StructField("points", T.LongType()),
])


def init_params(hidden: int, seed: int):
    """Initial weights of one series: uniform with fan-in bounds, drawn from ``seed``."""
    rng = np.random.default_rng(seed)
    bound2 = 1 / np.sqrt(hidden)
    return (rng.uniform(-1.0, 1.0, hidden), rng.uniform(-1.0, 1.0, hidden),
            rng.uniform(-bound2, bound2, hidden), rng.uniform(-bound2, bound2))


def adam_fit_many(x: np.ndarray, y: np.ndarray, mask: np.ndarray, init, lr: float, epochs: int):
    """Full-batch Adam on mean squared error for many series at once.

    ``x``, ``y``, ``mask`` are series x points (padded, mask 1 on real points);
    ``init`` is (w1, b1, w2, b2) with a leading series axis.  Each series is
    fitted independently - the arrays only batch the arithmetic.
    Returns the final parameters and the per-epoch loss of every series.
    """
    params = [np.array(p, dtype=np.float64) for p in init]
    m = [np.zeros_like(p) for p in params]
    v = [np.zeros_like(p) for p in params]
    beta1, beta2, eps = 0.9, 0.999, 1e-8
    n = mask.sum(axis=1)
    losses = np.zeros((x.shape[0], epochs))
    for step in range(1, epochs + 1):
        w1, b1, w2, b2 = params
        z = x[:, :, None] * w1[:, None, :] + b1[:, None, :]
        h = np.maximum(z, 0.0)
        pred = (h * w2[:, None, :]).sum(axis=2) + b2[:, None]
        err = (pred - y) * mask
        losses[:, step - 1] = (err ** 2).sum(axis=1) / n
        g = 2.0 * err / n[:, None]
        gh = g[:, :, None] * w2[:, None, :] * (z > 0)
        grads = [(gh * x[:, :, None]).sum(axis=1), gh.sum(axis=1),
                 (h * g[:, :, None]).sum(axis=1), g.sum(axis=1)]
        for i in range(4):
            m[i] = beta1 * m[i] + (1 - beta1) * grads[i]
            v[i] = beta2 * v[i] + (1 - beta2) * grads[i] ** 2
            mh = m[i] / (1 - beta1 ** step)
            vh = v[i] / (1 - beta2 ** step)
            params[i] = params[i] - lr * mh / (np.sqrt(vh) + eps)
    return params, losses


def fit_mlp(df: DataFrame, by: Sequence[str], x: str = "t_scaled", y: str = "scaled",
            hidden: int = 10, lr: float = 0.05, epochs: int = 200, seed: int = 0,
            chunk: int = 256) -> DataFrame:
    """One network per group: ``by`` columns plus weights, per-epoch loss and point count.

    Rows are hash-partitioned by series and sorted, so each task sees whole
    series one after another; it fits them ``chunk`` series at a time with one
    vectorised Adam run, holding only the current chunk in memory.
    """
    ship_package(df.sparkSession)
    by = list(by)
    schema = T.StructType([df.schema[c] for c in by] + list(FIT_SCHEMA.fields))
    ordered = spread(df.select(*by, x, y), *by).sortWithinPartitions(*by)

    def fit_chunk(groups):
        import zlib
        size = max(len(g) for _, g in groups)
        xs = np.zeros((len(groups), size))
        ys = np.zeros((len(groups), size))
        mask = np.zeros((len(groups), size))
        inits = []
        for i, (key, g) in enumerate(groups):
            k = len(g)
            xs[i, :k] = g[x].to_numpy(float)
            ys[i, :k] = g[y].to_numpy(float)
            mask[i, :k] = 1.0
            inits.append(init_params(hidden, seed + zlib.crc32("|".join(map(str, key)).encode())))
        init = [np.stack([p[j] for p in inits]) for j in range(4)]
        (w1, b1, w2, b2), losses = adam_fit_many(xs, ys, mask, init, lr, epochs)
        rows = []
        for i, (key, g) in enumerate(groups):
            row = dict(zip(by, key))
            row.update(w1=w1[i].tolist(), b1=b1[i].tolist(), w2=w2[i].tolist(), b2=float(b2[i]),
                       losses=losses[i].tolist(), points=len(g))
            rows.append(row)
        return pd.DataFrame(rows, columns=schema.fieldNames())

    def run(batches):
        pending, carry = [], None
        for pdf in batches:
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            groups = [(k if isinstance(k, tuple) else (k,), g) for k, g in pdf.groupby(by, sort=False, dropna=False)]
            carry = groups[-1][1] if groups else None
            for key, g in groups[:-1]:
                pending.append((key, g))
                if len(pending) >= chunk:
                    yield fit_chunk(pending)
                    pending = []
        if carry is not None and len(carry):
            pending.append((tuple(carry[c].iloc[0] for c in by), carry))
        if pending:
            yield fit_chunk(pending)

    return ordered.mapInPandas(run, schema)
