"""Fitted linear models: coefficients, DataFrame scoring and persistence."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.names import column, quoted
from stormledger.functions.numeric import finite_or_null
from stormledger.functions.text import normalize_category
from stormledger.operators.joins import join_lookup
from stormledger.sources import files
from stormledger.sources.scratch import create_local_table
from stormledger.sources.tables import write_parquet

LABEL = "label"
PREDICTED = "predicted"

_TERMS_SCHEMA = """
    term string, predictor string, level string, n_train bigint, coefficient double,
    median double, label_mean double, train_mse double"""


@dataclass(frozen=True)
class Design:
    """The categorical and numeric predictors of a model.

    Categorical features are normalised and one-hot encoded using the training levels. Null or
    non-finite numeric values are imputed with the training median, or 0 if there is none.
    """

    categories: tuple[str, ...] = ()
    numbers: tuple[str, ...] = ()

    @property
    def predictors(self) -> tuple[str, ...]:
        return (*self.categories, *self.numbers)

    def only(self, *names: str) -> "Design":
        """Return a design restricted to the named predictors."""
        return Design(
            tuple(name for name in self.categories if name in names),
            tuple(name for name in self.numbers if name in names),
        )


class CategoryLevel(NamedTuple):
    """Training row count and coefficient for one level of a categorical feature."""

    n_train: int
    coefficient: float


@dataclass(frozen=True)
class LinearModel:
    """A linear model's unstandardised coefficients, category levels and imputation medians.

    The most frequent level of each categorical feature is the reference level, with coefficient 0.
    Unseen levels are scored as the reference. An untrained model has no weights and predicts null.
    """

    n_train: int
    intercept: float | None
    slopes: Mapping[str, float | None]
    medians: Mapping[str, float | None]
    levels: Mapping[str, Mapping[str, CategoryLevel]] = field(default_factory=dict)
    label_mean: float | None = None
    train_mse: float | None = None

    @classmethod
    def untrained(cls, design: Design) -> "LinearModel":
        """Return the model for an empty training set."""
        return cls(
            0, None, dict.fromkeys(design.numbers), dict.fromkeys(design.numbers)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a model that `save` wrote to `path`."""
        slopes, medians, levels = {}, {}, {}
        for row in read_terms(spark, path).collect():
            if row.predictor is None:
                intercept_row = row
            elif row.level is None:
                slopes[row.predictor], medians[row.predictor] = (
                    row.coefficient,
                    row.median,
                )
            else:
                level_stats = CategoryLevel(row.n_train, row.coefficient)
                levels.setdefault(row.predictor, {})[row.level] = level_stats
        summary = {
            "label_mean": intercept_row.label_mean,
            "train_mse": intercept_row.train_mse,
        }
        return cls(
            intercept_row.n_train,
            intercept_row.coefficient,
            slopes,
            medians,
            levels,
            **summary,
        )

    def save(self, spark: SparkSession, path: str) -> str:
        """Save the model as a Parquet table with one row per term, overwriting `path`."""
        n_train = self.n_train
        summary = (self.label_mean, self.train_mse)
        null_summary = (None, None)
        terms = [("intercept", None, None, n_train, self.intercept, None, *summary)]
        for name, slope in self.slopes.items():
            terms.append(
                (name, name, None, n_train, slope, self.medians[name], *null_summary)
            )
        for name, levels in self.levels.items():
            for level, level_stats in levels.items():
                terms.append(
                    (f"{name}={level}", name, level, *level_stats, None, *null_summary)
                )
        return write_parquet(
            create_local_table(spark, terms, _TERMS_SCHEMA).frame.coalesce(1), path
        )

    def score(self, df: DataFrame, output_col: str = PREDICTED) -> DataFrame:
        """Add this model's prediction to every row."""
        keyed_df = df.withColumn("_model", F.lit(0))
        return score_by_model(keyed_df, {0: self}, "_model", output_col).drop("_model")


def read_terms(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved model as a DataFrame with one row per `term`, such as 'incidentType=FLOOD'."""
    if not files.is_write_complete(spark, path):
        raise FileNotFoundError(f"No finished model at {path}. Train one first.")
    return spark.read.schema(_TERMS_SCHEMA).parquet(path)


def score_by_model(
    df: DataFrame,
    models: Mapping[int, LinearModel],
    model_key_col: str,
    output_col: str = PREDICTED,
) -> DataFrame:
    """Score each row with the model selected by `model_key_col`. Models must share one design."""
    trained_models = {key: model for key, model in models.items() if model.n_train}
    if not trained_models:
        return df.withColumn(output_col, F.lit(None).cast("double"))
    first_model = next(iter(trained_models.values()))
    scored_df = _score_numeric_features(
        df, trained_models, sorted(first_model.slopes), model_key_col, output_col
    )
    for name in sorted(first_model.levels):
        scored_df = _add_level_weights(
            scored_df, trained_models, name, model_key_col, output_col
        )
    return scored_df


def _score_numeric_features(
    df: DataFrame,
    models: Mapping[int, LinearModel],
    numeric_cols: Sequence[str],
    model_key_col: str,
    output_col: str,
) -> DataFrame:
    """Set `output_col` to the intercept plus the numeric feature terms of each row's model."""
    map_entries = []
    for key, model in models.items():
        slopes, medians = [model.slopes[n] for n in numeric_cols], [
            model.medians[n] for n in numeric_cols
        ]
        params_sql = ", ".join(
            f"{float(x)!r}D" for x in (*slopes, *medians, model.intercept)
        )
        map_entries.append(f"{key:d}, array({params_sql})")
    temp_cols = {
        f"_number_{i}": finite_or_null(name) for i, name in enumerate(numeric_cols)
    }
    temp_cols["_own"] = F.expr(
        f"map({', '.join(map_entries)})[{quoted(model_key_col)}]"
    )

    n = len(numeric_cols)
    terms = [f"_own[{i}] * coalesce(_number_{i}, _own[{n + i}])" for i in range(n)]
    prediction = F.expr(" + ".join([f"_own[{2 * n}]", *terms]))
    return df.withColumns(temp_cols).withColumn(output_col, prediction).drop(*temp_cols)


def _add_level_weights(
    scored_df: DataFrame,
    models: Mapping[int, LinearModel],
    category_col: str,
    model_key_col: str,
    output_col: str,
) -> DataFrame:
    """Add the level coefficient from each row's model to `output_col`. Unseen levels add 0."""
    weights = create_local_table(
        scored_df.sparkSession,
        [
            (key, level, level_stats.coefficient)
            for key, model in models.items()
            for level, level_stats in model.levels[category_col].items()
        ],
        f"{quoted(model_key_col)} int, _level string, _level_weight double",
    )
    normalized_df = scored_df.withColumn("_level", normalize_category(category_col))
    return (
        join_lookup(normalized_df, weights, [model_key_col, "_level"])
        .withColumn(output_col, column(output_col) + F.zeroifnull("_level_weight"))
        .drop("_level", "_level_weight")
    )
