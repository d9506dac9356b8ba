"""Fit ordinary least squares with an intercept to a DataFrame with a `label` column.

Each function scans its input three times, once for the medians and twice for the sums, regardless
of how many models it fits. Rows without a label are dropped.
"""

from collections.abc import Collection, Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.functions.names import quoted
from stormledger.functions.numeric import finite_or_null
from stormledger.models.cell_sums import CellSums
from stormledger.models.linear import LABEL, Design, LinearModel
from stormledger.models.normal_equations import NormalEquations
from stormledger.operators.encoding import normalize_categories
from stormledger.operators.joins import join_lookup
from stormledger.operators.quantiles import MEDIAN, exact_quantiles
from stormledger.operators.reshape import melt
from stormledger.sources.scratch import create_local_table, stage

# In forward selection, errors within this relative tolerance of the minimum count as a tie.
TIE_TOLERANCE = 1e-6

TrainingSets = Mapping[int, Collection[int]]


def fit(train_df: DataFrame, design: Design) -> LinearModel:
    """Learn category levels, imputation medians and coefficients from all of `train_df`."""
    return _build_solver(train_df, design).solve(design)


def fit_per_training_set(
    train_df: DataFrame, design: Design, cell_col: str, training_sets: TrainingSets
) -> dict[int, LinearModel]:
    """Fit one model per training set, using only rows whose integer `cell_col` is in that set."""
    solvers = _build_solvers(train_df, design, cell_col, training_sets)
    return {key: solver.solve(design) for key, solver in solvers}


def forward_selection(
    train_df: DataFrame, design: Design, max_steps: int
) -> list[tuple[str, float]]:
    """Greedily add the predictor that most reduces the mean squared error at each step.

    Returns each selected predictor with the MSE after adding it. Ties are broken by ascending name.
    """
    solver = _build_solver(train_df, design)
    selected: dict[str, float] = {}
    for _ in range(min(max_steps, len(design.predictors))):
        candidates = sorted(set(design.predictors) - selected.keys())
        errors = {
            name: solver.solve(design.only(*selected, name)).train_mse
            for name in candidates
        }
        if None in errors.values():
            break
        tie_threshold = min(errors.values()) * (1 + TIE_TOLERANCE)
        best_predictor = next(
            name for name in candidates if errors[name] <= tie_threshold
        )
        # Adding a predictor cannot raise the training MSE, so any increase is rounding error.
        selected[best_predictor] = min([errors[best_predictor], *selected.values()])
    return list(selected.items())


def _build_solver(train_df: DataFrame, design: Design) -> NormalEquations:
    return next(
        _build_solvers(
            train_df.withColumn("_cell", F.lit(0)), design, "_cell", {0: [0]}
        )
    )[1]


def _build_solvers(
    train_df: DataFrame, design: Design, cell_col: str, training_sets: TrainingSets
) -> Iterator[tuple[int, NormalEquations]]:
    if not training_sets:
        return
    prepared_df = (
        normalize_categories(train_df, design.categories)
        .withColumns({name: finite_or_null(name) for name in (*design.numbers, LABEL)})
        .where(f"{LABEL} IS NOT NULL AND {quoted(cell_col)} IS NOT NULL")
    )
    medians = _training_medians(prepared_df, design, cell_col, training_sets)
    largest_set_key = max(training_sets, key=lambda key: len(training_sets[key]))
    sums = CellSums.compute(
        prepared_df, design, cell_col, origin=medians[largest_set_key]
    )
    for key, cells in training_sets.items():
        yield key, sums.equations(cells, medians[key])


def _training_medians(
    df: DataFrame, design: Design, cell_col: str, training_sets: TrainingSets
) -> dict[int, dict[str, float]]:
    """Compute exact medians per training set, reusing value counts across overlapping sets."""
    value_counts = stage(
        melt(df, design.numbers, keep=[cell_col])
        .where("value IS NOT NULL")
        .groupBy(quoted(cell_col), "column_name", "value")
        .agg(F.count("*").alias("n"))
    )
    membership = create_local_table(
        df.sparkSession,
        [(key, cell_id) for key, cells in training_sets.items() for cell_id in cells],
        f"_set int, {quoted(cell_col)} int",
    )
    set_counts_df = join_lookup(value_counts.frame, membership, [cell_col], "inner")
    group_cols = ["_set", "column_name"]
    medians_df = exact_quantiles(
        set_counts_df,
        group_cols,
        "value",
        MEDIAN,
        weight="n",
        max_rows=value_counts.n_rows,
    )
    medians = {key: dict.fromkeys(design.numbers, 0.0) for key in training_sets}
    for key, name, median in medians_df.collect():
        medians[key][name] = median
    return medians
