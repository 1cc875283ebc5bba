"""Aggregate expressions shared by the profile and evaluation operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column) -> Column:
    """Treat a floating NaN as a missing value."""
    return F.when(~F.isnan(col), col)


def forecast_metrics(truth: str = "truth", pred: str = "pred") -> list[Column]:
    """n_scored, rmse, mae, mape (percent) and r2 = 1 - SSE/SST over the group's rows.

    mape is null when any truth is 0 and r2 is null when truth is constant, instead
    of dividing by zero.
    """
    t, p = F.col(truth), F.col(pred)
    e = t - p
    zero_truth = F.sum(F.when(t == 0, 1).otherwise(0))
    sst = F.var_pop(t)
    return [
        F.count(F.lit(1)).alias("n_scored"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        # The division runs per row inside the aggregate, before the outer guard.
        F.when(zero_truth == 0, F.avg(F.try_divide(F.abs(e), F.abs(t))) * 100.0).alias("mape"),
        F.when(sst > 0, F.lit(1.0) - F.avg(e * e) / sst).alias("r2"),
    ]


def safe_corr(a: Column, b: Column) -> Column:
    """Pearson correlation on pairwise-complete rows; null (never an error) when constant."""
    sxy = F.regr_sxy(a, b)
    sxx = F.regr_sxx(a, b)
    syy = F.regr_syy(a, b)
    return F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
