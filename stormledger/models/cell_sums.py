"""Sufficient statistics for least squares, aggregated once in Spark for many training sets.

With indicator columns, the design matrix's cross products reduce to counts and sums per level and
per pair of levels, so no feature vectors are built. Statistics are grouped by cell (a fold or a
year) and by the null pattern of the numeric features. They are additive, so they can be reused for
any union of cells and any imputed values: every fold, backtest year and subset of predictors.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.functions.names import quoted
from stormledger.models.linear import LABEL, Design
from stormledger.models.normal_equations import (
    NormalEquations,
    SparseMatrix,
    pairwise_products,
    build_symmetric_matrix,
)
from stormledger.settings import MAX_MODEL_BYTES
from stormledger.sources.scratch import stage


@dataclass(frozen=True)
class _Sums:
    """Aggregated rows as arrays. `missing` flags the numeric features that are null per group."""

    cell: np.ndarray
    n: np.ndarray
    levels: np.ndarray
    missing: np.ndarray
    sums: np.ndarray
    products: np.ndarray

    @classmethod
    def of(
        cls, sums_pdf: pd.DataFrame, positions: np.ndarray, n_levels: int, width: int
    ) -> "_Sums":
        """Build from the rows grouped by exactly `n_levels` levels; see `_level_positions`."""
        mask = (positions >= 0).sum(axis=1) == n_levels
        sums_pdf = sums_pdf[mask]
        positions = positions[mask]
        return cls(
            cell=sums_pdf["cell"].to_numpy(int),
            n=sums_pdf["n"].to_numpy(float),
            levels=positions[positions >= 0].reshape(len(sums_pdf), n_levels),
            missing=(sums_pdf["missing"].to_numpy(int)[:, None] >> np.arange(width))
            & 1,
            sums=np.array(sums_pdf["sums"].tolist(), float),
            products=np.array(sums_pdf["products"].tolist(), float),
        )

    def within(self, cells: Collection[int]) -> "_Sums":
        mask = np.isin(self.cell, list(cells))
        return _Sums(**{name: values[mask] for name, values in vars(self).items()})


@dataclass(frozen=True)
class CellSums:
    """Sufficient statistics for each cell: overall, per level and per pair of levels."""

    levels: Sequence[tuple[str, str]]
    origin: Mapping[str, float]
    overall: _Sums
    per_level: _Sums
    per_pair: _Sums

    @classmethod
    def compute(
        cls, df: DataFrame, design: Design, cell_col: str, origin: Mapping[str, float]
    ) -> "CellSums":
        """Aggregate preprocessed rows, checking the result size before collecting to the driver."""
        sums = stage(_aggregate_cell_sums(df, design, cell_col, origin))
        if sums.n_bytes > MAX_MODEL_BYTES.get(df.sparkSession):
            raise ValueError(
                f"The levels of {design.categories} need {sums.n_bytes:,} bytes of sums. Unless one"
                f" of them is an identifier, raise {MAX_MODEL_BYTES.key}."
            )
        sums_pdf = sums.frame.toArrow().to_pandas()
        levels, positions = _level_positions(sums_pdf, design)
        overall, per_level, per_pair = (
            _Sums.of(sums_pdf, positions, n_levels, width=len(origin) + 1)
            for n_levels in range(3)
        )
        return cls(levels, origin, overall, per_level, per_pair)

    def equations(
        self, cells: Collection[int], medians: Mapping[str, float]
    ) -> NormalEquations:
        """Build the normal equations for `cells`, imputing missing values with `medians`."""
        # Missing values were summed as 0 (the origin). These offsets shift them to the median.
        median_offsets = np.array(
            [*(medians[name] - center for name, center in self.origin.items()), 0.0]
        )
        n_levels = len(self.levels)
        sums = np.zeros(n_levels + len(median_offsets))
        numeric_idx = n_levels + np.arange(len(median_offsets))

        # Indicator x indicator: co-occurrence counts for levels of two categorical features.
        per_pair = self.per_pair.within(cells)
        left_idx, right_idx = per_pair.levels.T
        blocks = [(left_idx, right_idx, per_pair.n), (right_idx, left_idx, per_pair.n)]

        # Numeric x numeric: expand (observed + fill) * (observed + fill).
        overall = self.overall.within(cells)
        if len(overall.n):
            fill_values = overall.missing * median_offsets
            imputed_sums = overall.sums + overall.n[:, None] * fill_values
            sums[n_levels:] = imputed_sums.sum(axis=0)
            observed_products = build_symmetric_matrix(
                overall.products.sum(axis=0), len(median_offsets)
            )
            blocks += [
                (
                    numeric_idx[:, None],
                    numeric_idx,
                    observed_products
                    + overall.sums.T @ fill_values
                    + fill_values.T @ imputed_sums,
                )
            ]

        # Indicator x numeric: per-level sums. The indicator diagonal holds the level counts.
        per_level = self.per_level.within(cells)
        if len(per_level.n):
            level_idx = per_level.levels
            counts = per_level.n[:, None]
            imputed_sums = per_level.sums + counts * per_level.missing * median_offsets
            np.add.at(sums, level_idx, counts)
            blocks += [
                (level_idx, numeric_idx, imputed_sums),
                (numeric_idx, level_idx, imputed_sums),
                (level_idx, level_idx, counts),
            ]

        products = SparseMatrix.of(*blocks)
        return NormalEquations(
            self.levels, self.origin, medians, int(overall.n.sum()), sums, products
        )


def _aggregate_cell_sums(
    df: DataFrame, design: Design, cell_col: str, origin: Mapping[str, float]
) -> DataFrame:
    """Aggregate by `cell`, the `missing` bitmask and up to two categorical features.

    Categorical columns are aliased `c0`, `c1`, etc. and are null in rows not grouped by them. Only
    the overall rows have `products`, and rows grouped by two features have only the count `n`.
    """
    centered_exprs = [
        f"coalesce({quoted(name)} - {center!r}D, 0D)" for name, center in origin.items()
    ]
    values = {
        f"z{i}": expr
        for i, expr in enumerate([*centered_exprs, f"coalesce({LABEL}, 0D)"])
    }
    null_bits = [
        f"if({quoted(name)} IS NULL, {1 << i}L, 0L)" for i, name in enumerate(origin)
    ]
    categories = {f"c{i}": quoted(name) for i, name in enumerate(design.categories)}
    columns = {
        "cell": quoted(cell_col),
        "missing": " | ".join(["0L", *null_bits]),
        **categories,
        **values,
    }
    df = df.selectExpr(*(f"{expr} AS {name}" for name, expr in columns.items()))

    overall_df = df.groupBy("cell", "missing").agg(
        F.count("*").alias("n"),
        _sum_each(values).alias("sums"),
        _sum_each(pairwise_products(values)).alias("products"),
    )
    if not categories:
        return overall_df
    by_level_df = _sums_by_level(df, list(categories), list(values))
    return overall_df.unionByName(by_level_df, allowMissingColumns=True)


def _sums_by_level(
    df: DataFrame, category_cols: list[str], value_cols: list[str]
) -> DataFrame:
    """Aggregate per level and level pair, pre-aggregating to keep the grouping sets input small."""
    grouping_sets = [
        *(["cell", "missing", name] for name in category_cols),
        *(["cell", *pair] for pair in combinations(category_cols, 2)),
    ]
    rollup_sums = _sum_each(f"sums[{i}]" for i in range(len(value_cols)))
    return (
        df.groupBy("cell", "missing", *category_cols)
        .agg(F.count("*").alias("n"), _sum_each(value_cols).alias("sums"))
        .groupingSets(grouping_sets, "cell", "missing", *category_cols)
        .agg(F.sum("n").alias("n"), rollup_sums.alias("sums"))
        .selectExpr(
            "cell",
            *category_cols,
            "n",
            "if(missing IS NULL, NULL, sums) AS sums",
            "coalesce(missing, 0) AS missing",
        )
    )


def _sum_each(exprs: Iterable[str]) -> Column:
    return F.expr(f"array({', '.join(f'sum({expr})' for expr in exprs)})")


def _level_positions(
    sums_pdf: pd.DataFrame, design: Design
) -> tuple[list[tuple[str, str]], np.ndarray]:
    """Return all (category, level) pairs and their indices per row and category (-1 if null)."""
    levels = []
    positions = np.empty((len(sums_pdf), len(design.categories)), int)
    for index, name in enumerate(design.categories):
        column = sums_pdf[f"c{index}"]
        level_to_pos = {
            level: pos
            for pos, level in enumerate(sorted(set(column.dropna())), len(levels))
        }
        positions[:, index] = [level_to_pos.get(level, -1) for level in column]
        levels += [(name, level) for level in level_to_pos]
    return levels, positions
