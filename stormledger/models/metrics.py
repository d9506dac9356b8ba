"""Regression evaluation metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.functions.aggregates import varies
from stormledger.models.linear import LABEL, PREDICTED


def regression_metrics(
    predictions: DataFrame,
    group_cols: Sequence[str] = (),
    baseline: float | None = None,
) -> DataFrame:
    """Compute `n`, `mse`, `mae`, `r2` and `baseline_mse` for each group.

    `baseline_mse` is the MSE of always predicting `baseline`. R squared is relative to the group's
    mean label, and is null if the label is constant within the group.
    """
    label = F.col(LABEL)
    error = label - F.col(PREDICTED)
    baseline_error = label - F.lit(baseline).cast("double")
    mse = F.avg(error * error)
    return predictions.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        mse.alias("mse"),
        F.avg(F.abs(error)).alias("mae"),
        F.when(varies(LABEL), 1 - F.try_divide(mse, F.var_pop(label))).alias("r2"),
        F.avg(baseline_error * baseline_error).alias("baseline_mse"),
    )
