"""Reference least-squares implementation on a full design matrix, used to validate the models."""

import numpy as np
import pandas as pd

from stormledger.feeds import CATEGORICAL_COLUMNS, TARGET
from stormledger.models.linear import Design
from stormledger.plans.forecasting import PROGRAM_FLAGS
from stormledger.queries.features_sql import SPLIT_HASH, WITH_DATE_FEATURES
from stormledger.queries.values_sql import (
    category,
    format_each,
    log_scale,
    parse_columns,
)
from tests.comparison import fetch_sql_records

COST_EXAMPLES = f"""{WITH_DATE_FEATURES}
SELECT * REPLACE ({parse_columns(CATEGORICAL_COLUMNS, category)},
                  {format_each(PROGRAM_FLAGS, "coalesce({c}::INT, 0) AS {c}")}),
       {log_scale(TARGET)} AS label, {SPLIT_HASH} < 0.8 * 2 ** 32 AS in_training,
       {SPLIT_HASH} % 5 AS fold
FROM dated"""


def load_examples(sql: str, data_dir: str, key: str = "disasterNumber") -> pd.DataFrame:
    return pd.DataFrame(fetch_sql_records(sql, data_dir)).set_index(key).sort_index()


def build_design_matrix(
    df: pd.DataFrame, train_df: pd.DataFrame, design: Design
) -> np.ndarray:
    def replace_inf_with_nan(table: pd.DataFrame, name: str) -> pd.Series:
        return table[name].astype(float).replace([np.inf, -np.inf], np.nan)

    columns = [np.ones(len(df))]
    for name in design.categories:
        columns += [df[name] == level for level in train_df[name].unique()]
    for name in design.numbers:
        train_values = replace_inf_with_nan(train_df, name).dropna()
        median = train_values.median() if len(train_values) else 0.0
        columns.append(replace_inf_with_nan(df, name).fillna(median) - median)
    return np.column_stack(columns).astype(float)


def predict_least_squares(
    df: pd.DataFrame, train_df: pd.DataFrame, design: Design
) -> pd.Series:
    """Return the least-squares prediction for each row of `df`, or NaN where it is not unique."""
    x_train = build_design_matrix(train_df, train_df, design)
    x_test = build_design_matrix(df, train_df, design)
    pseudoinverse = np.linalg.pinv(x_train, rcond=1e-11)
    is_estimable = (
        np.abs(x_test - x_test @ (pseudoinverse @ x_train)).max(axis=1, initial=0)
        < 1e-6
    )
    return pd.Series(x_test @ (pseudoinverse @ train_df.label), df.index).where(
        is_estimable
    )


def assert_least_squares(
    predicted: pd.Series,
    df: pd.DataFrame,
    train_df: pd.DataFrame,
    design: Design,
    tolerance: float = 1e-6,
) -> None:
    expected = predict_least_squares(df, train_df, design).dropna()
    assert sorted(predicted.index) == sorted(df.index) and np.isfinite(predicted).all()
    assert len(expected) and np.allclose(
        predicted[expected.index], expected, rtol=0, atol=tolerance
    )
