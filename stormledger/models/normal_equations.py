"""Exact least squares from the sums and cross products of a training set.

The size of the system depends only on the predictors, so it is cheap to solve regardless of row
count. Only co-occurring levels have a nonzero cross product, so the matrix is stored sparsely and
solved with the conjugate gradient method, whether there are ten levels or a million.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, Row
from pyspark.sql import functions as F

from stormledger.models.linear import Design, CategoryLevel, LinearModel

# Variation below this fraction of a column's magnitude is treated as rounding error.
_NOISE_TOLERANCE = 1e-12

# Gradient norms, relative to the label's scale: the stopping threshold and the maximum accepted.
_TARGET_GRADIENT = 1e-13
_GRADIENT_TOLERANCE = 1e-6

# In exact arithmetic, conjugate gradient would need only one iteration per weight.
_STEPS_PER_WEIGHT = 100


class ConvergenceError(ArithmeticError):
    """Raised when rounding error prevents the least-squares solver from converging."""


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, *blocks: tuple[np.ndarray, np.ndarray, np.ndarray]) -> "SparseMatrix":
        """Build from (rows, columns, values) blocks, broadcasting the arrays within each block."""
        parts = zip(*(np.broadcast_arrays(*block) for block in blocks), strict=True)
        return cls(
            *(np.concatenate([array.ravel() for array in part]) for part in parts)
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], len(vector))

    def diagonal(self, size: int) -> np.ndarray:
        return np.bincount(self.rows, self.values * (self.rows == self.columns), size)


def pairwise_products(exprs: Iterable[str]) -> list[str]:
    """Return pairwise products of SQL expressions in the order `build_symmetric_matrix` expects."""
    return [f"{a} * {b}" for a, b in combinations_with_replacement(exprs, 2)]


def build_symmetric_matrix(upper: np.ndarray, size: int) -> np.ndarray:
    """Build a symmetric matrix from its upper triangle, given in row-major order."""
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper
    return matrix + np.triu(matrix, 1).T


def moment_sums(exprs: Sequence[str], weight: str) -> list[Column]:
    """Return the weighted count, sums and cross products of SQL expressions as flat columns."""
    terms = {
        "n": "1",
        **{f"sum_{i}": expr for i, expr in enumerate(exprs)},
        **{
            f"product_{i}": product
            for i, product in enumerate(pairwise_products(exprs))
        },
    }
    return [F.expr(f"sum({weight} * {term}) AS {name}") for name, term in terms.items()]


@dataclass(frozen=True)
class NormalEquations:
    """Sufficient statistics for one training set.

    Columns are ordered as the indicators for `levels`, the numeric features centred on `origin`,
    and then the label. Centring on an origin near the data keeps the system well conditioned.
    """

    levels: Sequence[tuple[str, str]]
    origin: Mapping[str, float]
    medians: Mapping[str, float]
    n: int
    sums: np.ndarray
    products: SparseMatrix

    @classmethod
    def of_moments(cls, moments: Row, origin: Mapping[str, float]) -> "NormalEquations":
        """Build from a `moment_sums` row over non-null, `origin`-centred features and the label."""
        stats = moments.asDict()
        sums = np.array(
            [stats[name] or 0.0 for name in stats if name.startswith("sum_")]
        )
        upper = np.array(
            [stats[name] or 0.0 for name in stats if name.startswith("product_")]
        )
        products = SparseMatrix.of(
            (*np.indices((len(sums),) * 2), build_symmetric_matrix(upper, len(sums)))
        )
        return cls([], origin, origin, stats["n"] or 0, sums, products)

    def solve(self, design: Design) -> LinearModel:
        """Fit a least-squares model on some or all of the predictors, which may be collinear."""
        if self.n == 0:
            return LinearModel.untrained(design)
        level_indices = {name: [] for name in design.categories}
        for index, (name, _) in enumerate(self.levels):
            if name in level_indices and self.sums[index]:
                level_indices[name].append(index)
        reference_indices = {
            max(indices, key=lambda index: self.sums[index])
            for indices in level_indices.values()
        }
        numeric_indices = {
            name: len(self.levels) + offset
            for offset, name in enumerate(self.origin)
            if name in design.numbers
        }
        indicator_indices = [
            index
            for indices in level_indices.values()
            for index in indices
            if index not in reference_indices
        ]
        weights, mse = self._least_squares(
            [*indicator_indices, *numeric_indices.values()]
        )

        means = self.sums / self.n
        slopes = {
            name: float(weights[index]) for name, index in numeric_indices.items()
        }
        origin_offset = sum(slope * self.origin[name] for name, slope in slopes.items())
        return LinearModel(
            n_train=self.n,
            intercept=float(means[-1] - weights @ means - origin_offset),
            slopes=slopes,
            medians={name: self.medians[name] for name in slopes},
            levels={
                name: {
                    self.levels[i][1]: CategoryLevel(
                        int(self.sums[i]), float(weights[i])
                    )
                    for i in indices
                }
                for name, indices in level_indices.items()
            },
            label_mean=float(means[-1]),
            train_mse=mse,
        )

    def _least_squares(
        self, feature_indices: Sequence[int]
    ) -> tuple[np.ndarray, float]:
        """Return the least-squares weights (minimum norm when standardised) and the MSE."""
        size, means = len(self.sums), self.sums / self.n

        def scatter_matvec(vector: np.ndarray) -> np.ndarray:
            return self.products.times(vector) - self.sums * (means @ vector)

        sum_squares = self.products.diagonal(size)
        centered_ss = sum_squares - self.sums * means
        noise_floor = _NOISE_TOLERANCE * sum_squares
        if centered_ss[-1] <= noise_floor[-1]:
            return np.zeros(size), 0.0
        nonconstant_indices = [
            index
            for index in feature_indices
            if centered_ss[index] > noise_floor[index]
        ]
        scale = np.zeros(size)
        scale[nonconstant_indices] = centered_ss[nonconstant_indices] ** -0.5

        label_products = scatter_matvec(np.arange(size) == size - 1)
        label_norm = centered_ss[-1] ** 0.5
        std_weights = _solve_conjugate_gradient(
            lambda v: scale * scatter_matvec(scale * v),
            scale * label_products / label_norm,
        )
        weights = scale * std_weights * label_norm
        residual_ss = centered_ss[-1] - weights @ label_products
        return weights, (
            float(residual_ss / self.n) if residual_ss > noise_floor[-1] else 0.0
        )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Find the minimum-norm solution of `A @ x = rhs`; `matvec` applies correlation matrix `A`."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(_STEPS_PER_WEIGHT * len(rhs)):
        product = matvec(direction)
        residual_sq = residual @ residual
        curvature = direction @ product
        if residual_sq <= _TARGET_GRADIENT**2 or curvature <= _NOISE_TOLERANCE * (
            direction @ direction
        ):
            break
        solution = solution + residual_sq / curvature * direction
        residual = residual - residual_sq / curvature * product
        direction = residual + (residual @ residual) / residual_sq * direction
    residual_norm = np.linalg.norm(rhs - matvec(solution))
    if not residual_norm <= _GRADIENT_TOLERANCE:
        raise ConvergenceError(
            f"Least squares stopped at a relative gradient of {residual_norm:.2g}."
        )
    return solution
