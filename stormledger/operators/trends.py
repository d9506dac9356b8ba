"""A target against each of several features, both on the log scale: trend lines and grids."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stormledger.functions.aggregates import varies
from stormledger.functions.names import quoted, sql_text
from stormledger.functions.numeric import log1p_clipped
from stormledger.operators.reshape import melt
from stormledger.sources.scratch import materialize

# A line through fewer points than this says nothing.
MIN_POINTS = 3

# The side of a grid cell, on the log scale.
CELL_WIDTH = 0.25

_HUBER_TOLERANCE = 1e-12
_HUBER_LOSS = "avg(if(abs(r) <= 1, r * r / 2, abs(r) - 0.5D))"

# For each feature, a line as (pivot, height, slope): it has that height at x = pivot.
Lines = Mapping[str, tuple[float, float, float]]


def loglog_trend(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """The least-squares line for each feature; its slope and intercept are null for constant x."""
    return (
        _to_log_points(df, features, target)
        .groupBy("feature")
        .agg(
            F.count("*").alias("n"),
            F.when(varies("x"), F.regr_slope("y", "x")).alias("slope"),
            F.when(varies("x"), F.regr_intercept("y", "x")).alias("intercept"),
        )
        .where(f"n >= {MIN_POINTS}")
    )


def compute_scatter_grid(
    df: DataFrame, features: Sequence[str], target: str, cell_width: float = CELL_WIDTH
) -> DataFrame:
    """The scatter plots as counts per square cell, which can be drawn for any number of rows."""
    return _count_points_per_cell(
        _to_log_points(df, features, target), ["feature"], cell_width
    )


def compute_pair_grid(df: DataFrame, cell_width: float = CELL_WIDTH) -> DataFrame:
    """Like `scatter_grid`, for every two of a few complete columns, taken as they are."""
    panels = list(combinations(df.columns, 2))
    axes = ", ".join(
        f"{sql_text(x)}, {sql_text(y)}, {quoted(x)}, {quoted(y)}" for x, y in panels
    )
    points = df.selectExpr(
        f"stack({len(panels)}, {axes}) AS (x_column, y_column, x, y)"
    )
    return _count_points_per_cell(points, ["x_column", "y_column"], cell_width)


def fit_robust_loglog_trend(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """The line with the least mean Huber loss (threshold 1) for each feature, with that loss.

    Each step of the search is one aggregation over the points of all unfinished features, and only
    a few sums per feature leave the cluster. Newton steps usually need five to twelve passes, where
    plain reweighted least squares needs dozens. A search ends only when no step can lower its
    loss any further. For constant x the slope is 0.
    """
    table = materialize(df.selectExpr(*map(quoted, [*features, target])))

    def residuals(lines: Lines) -> DataFrame:
        return _compute_residuals(_to_log_points(table, list(lines), target), lines)

    starts = (
        _to_log_points(table, features, target)
        .groupBy("feature")
        .agg(
            F.count("*").alias("n"),
            varies("x").alias("sloped"),
            F.avg("x").alias("pivot"),
            F.avg("y").alias("height"),
            F.when(varies("x"), F.regr_slope("y", "x")).alias("slope"),
        )
        .where(f"n >= {MIN_POINTS}")
    )
    searches = {
        row.feature: _HuberSearch(
            row.pivot, row.sloped, np.array([row.height, row.slope or 0.0])
        )
        for row in starts.collect()
    }
    while trials := {
        name: (s.pivot, *s.trial) for name, s in searches.items() if not s.finished
    }:
        for sums in _huber_sums(residuals(trials)).collect():
            searches[sums.feature].advance(sums)

    lines = {name: (search.pivot, *search.best) for name, search in searches.items()}
    return (
        residuals(lines)
        .groupBy("feature")
        .agg(
            F.count("*").alias("n"),
            F.expr("max(line[2]) AS slope"),
            F.expr("max(line[1] - line[2] * line[0]) AS intercept"),
            F.expr(f"{_HUBER_LOSS} AS mean_loss"),
        )
    )


@dataclass
class _HuberSearch:
    """A damped Newton search for one line, held as its height at x = `pivot` and its slope.

    `damping` is the share of their reweighting curvature that far points add to the Hessian. At 1
    a step is reweighted least squares, which cannot raise the loss; near 0 it is Newton's.
    """

    pivot: float
    sloped: bool
    trial: np.ndarray
    best: np.ndarray | None = None
    best_sums: Row | None = None
    damping: float = 1.0
    finished: bool = False

    def advance(self, sums: Row) -> None:
        """Take in the sums for the trial line and choose the next one."""
        if self.best_sums is None or sums.loss < self.best_sums.loss:
            self.best, self.best_sums = self.trial, sums
            self.damping /= 5
        elif self.damping == 1:
            self.finished = True
            return
        else:
            self.damping = min(self.damping * 10, 1.0)

        free = np.array([1.0, float(self.sloped)])
        pull = np.array(self.best_sums.pull) * free
        a, b, c = np.array(self.best_sums.near) + self.damping * np.array(
            self.best_sums.far
        )
        step = (
            np.linalg.pinv(np.array([[a, b], [b, c]]) * np.outer(free, free))
            @ pull
            * free
        )
        self.trial = self.best + step
        self.finished = pull @ step <= _HUBER_TOLERANCE * max(
            self.best_sums.loss, 1e-12
        )


def _to_log_points(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """`feature`, `x` and `y` for each row and feature where both values are there."""
    return (
        melt(
            df.withColumn("_y", log1p_clipped(target)),
            features,
            log1p_clipped,
            keep=["_y"],
        )
        .selectExpr("column_name AS feature", "value AS x", "_y AS y")
        .where("x IS NOT NULL AND y IS NOT NULL")
    )


def _count_points_per_cell(
    points: DataFrame, by: Sequence[str], cell_width: float
) -> DataFrame:
    cells = [
        F.expr(f"int(floor({axis} / {cell_width!r}D)) AS {axis}_cell") for axis in "xy"
    ]
    return points.groupBy(*by, *cells).agg(F.count("*").alias("n"))


def _compute_residuals(points: DataFrame, lines: Lines) -> DataFrame:
    """Each point's offset `u` and residual `r` from its feature's line."""
    entries = ", ".join(
        f"{sql_text(name)}, array({', '.join(f'{float(number)!r}D' for number in line)})"
        for name, line in lines.items()
    )
    # A map literal is data to the generated code, which is therefore compiled only once.
    by_feature = f"cast(map({entries}) AS map<string, array<double>>)"
    lined = points.selectExpr("*", f"{by_feature}[feature] AS line")
    return lined.selectExpr(
        "feature", "line", "x - line[0] AS u", "y - line[1] - line[2] * u AS r"
    )


def _huber_sums(residuals: DataFrame) -> DataFrame:
    """The loss, its negative gradient, and the curvature from near and from far points."""

    def moments(weight: str, count: int) -> str:
        return f"array({', '.join(f'avg({weight}' + ' * u' * k + ')' for k in range(count))})"

    return residuals.groupBy("feature").agg(
        F.expr(f"{_HUBER_LOSS} AS loss"),
        F.expr(f"{moments('greatest(least(r, 1D), -1D)', 2)} AS pull"),
        F.expr(f"{moments('if(abs(r) <= 1, 1D, 0D)', 3)} AS near"),
        F.expr(f"{moments('if(abs(r) <= 1, 0D, 1 / abs(r))', 3)} AS far"),
    )
