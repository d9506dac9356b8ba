"""Scalable kernel density estimation (KDE).

Cross joining every value with every grid point would multiply the row count by 200. This module
uses the fast Gauss transform instead (Greengard and Strain, 1991): the values in each narrow cell
are aggregated into a few series coefficients, and only the cells are evaluated on the grid. In
bandwidth units, for a value at offset d from its cell's centre and a grid point at offset u,

    exp(-(u - d)^2 / 2) = exp(-u^2 / 2) * sum over k of u^k * [d^k exp(-d^2 / 2) / k!]

and the bracketed term can be summed over the cell's values independently of u.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.functions.aggregates import sample_std
from stormledger.functions.names import column
from stormledger.operators.joins import join_lookup
from stormledger.operators.reshape import as_number
from stormledger.sources.scratch import stage

# Number of grid points, and how many bandwidths the grid extends beyond the data range.
DEFAULT_GRID_POINTS = 200
GRID_MARGIN = 3

# Cells of 1/16 bandwidth, a 12-term series and a cutoff of 12 bandwidths give a relative error
# of about 1e-14 within the cutoff; beyond it the kernel is below 1e-31.
_CELLS_PER_BANDWIDTH = 16
_SERIES_TERMS = 12
_KERNEL_CUTOFF = 12


def kernel_density(
    df: DataFrame,
    group_cols: Sequence[str],
    name: str,
    n_points: int = DEFAULT_GRID_POINTS,
) -> DataFrame:
    """Compute a Gaussian KDE with Scott's bandwidth, as `point`, `x` and `density` per group.

    Requires two scans and matches direct summation to floating-point accuracy. Groups with fewer
    than two distinct values are omitted.
    """
    keys = [column(key) for key in group_cols]
    values_df = df.select(*keys, as_number(name).alias("value"))
    grid_params = stage(_compute_grid_params(values_df, keys, n_points))

    def join_grid_params(input_df: DataFrame) -> DataFrame:
        return join_lookup(input_df, grid_params, group_cols, "inner", match_nulls=True)

    coefficients_df = _cell_coefficients(join_grid_params(values_df), keys)
    contributions_df = _evaluate_on_grid(join_grid_params(coefficients_df), n_points)
    full_grid_df = grid_params.frame.selectExpr(
        "*", f"explode(sequence(0, {n_points - 1})) AS point", "0D AS density"
    )
    return (
        contributions_df.unionByName(full_grid_df, allowMissingColumns=True)
        .groupBy(*keys, "point", F.expr("origin + point * step AS x"))
        .agg(F.sum("density").alias("density"))
    )


def _compute_grid_params(
    values_df: DataFrame, keys: Sequence[Column], n_points: int
) -> DataFrame:
    """Compute each group's value count `n`, bandwidth `h`, and grid `origin` and `step`."""
    n = F.count("value")
    min_value = F.min("value")
    max_value = F.max("value")
    h = sample_std("value") * F.pow(n, -0.2)
    grid_params_df = values_df.groupBy(*keys).agg(
        n.alias("n"),
        h.alias("h"),
        (min_value - GRID_MARGIN * h).alias("origin"),
        ((max_value - min_value + 2 * GRID_MARGIN * h) / (n_points - 1)).alias("step"),
    )
    return grid_params_df.where("h > 0")


def _cell_coefficients(values_df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Compute the `centre` (in bandwidths) and coefficients `c0`, `c1`, ... per group and cell."""
    coefficients = [
        F.expr(f"sum(kernel{' * d' * k}) / {math.factorial(k)} AS c{k}")
        for k in range(_SERIES_TERMS)
    ]
    return (
        values_df.selectExpr("*", "(value - origin) / h AS z")
        .selectExpr(
            "*", f"rint(z * {_CELLS_PER_BANDWIDTH}) / {_CELLS_PER_BANDWIDTH} AS centre"
        )
        .selectExpr("*", "z - centre AS d")
        .selectExpr("*", "exp(-d * d / 2) AS kernel")
        .groupBy(*keys, "centre")
        .agg(*coefficients)
    )


def _evaluate_on_grid(coefficients_df: DataFrame, n_points: int) -> DataFrame:
    """Compute each cell's `density` contribution at every grid `point` within the kernel cutoff."""
    first_point = f"int(greatest(floor((centre - {_KERNEL_CUTOFF}) * h / step), 0))"
    last_point = (
        f"int(least(ceil((centre + {_KERNEL_CUTOFF}) * h / step), {n_points - 1}))"
    )
    series_sql = "0D"
    for k in reversed(range(_SERIES_TERMS)):
        series_sql = f"c{k} + u * ({series_sql})"
    return (
        coefficients_df.selectExpr(
            "*", f"explode(sequence({first_point}, {last_point})) AS point"
        )
        .selectExpr("*", "point * step / h - centre AS u")
        .selectExpr(
            "*",
            f"exp(-u * u / 2) * ({series_sql}) / (n * h * sqrt(2 * pi())) AS density",
        )
    )
