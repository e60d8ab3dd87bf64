"""A fitted scaler for many series at once: its figures are a table, so rows that come later scale the same way.

Values are scaled by their mean and population deviation, after a natural log if wanted; so is the time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _deviation(c: Column) -> Column:
    """Population deviation, 1 where all values are equal."""
    found = F.stddev_pop(c)
    return F.when(found == 0, 1.0).otherwise(found)


def fit_scaler(rows: DataFrame, by: Sequence[str], value: str = "value", t: str = "t", log: bool = True) -> DataFrame:
    """One row per series (``by``) with ``mean``, ``sd``, ``t_mean`` and ``t_sd``."""
    v, at = F.ln(value) if log else F.col(value), F.col(t).cast("double")
    return rows.groupBy(*by).agg(F.avg(v).alias("mean"), _deviation(v).alias("sd"),
                                 F.avg(at).alias("t_mean"), _deviation(at).alias("t_sd"))


def scale(rows: DataFrame, figures: DataFrame, by: Sequence[str], value: str = "value", t: str = "t", log: bool = True) -> DataFrame:
    """``rows`` of the series in ``figures`` with the figures and the columns ``scaled`` and ``t_scaled``."""
    v = F.ln(value) if log else F.col(value)
    return rows.join(figures, list(by)).withColumns({"scaled": (v - F.col("mean")) / F.col("sd"),
                                                     "t_scaled": (F.col(t) - F.col("t_mean")) / F.col("t_sd")})


def restore(scaled: Column, log: bool = True) -> Column:
    """The value that a scaled one stands for, in a row that carries the figures."""
    value = scaled * F.col("sd") + F.col("mean")
    return F.exp(value) if log else value
