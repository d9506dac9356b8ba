"""Incremental training of the cost model from a stream of financial summaries."""

from pyspark.sql import DataFrame

from stormledger.feeds import KEY, ROW_ID, TARGET
from stormledger.functions.numeric import log1p_clipped
from stormledger.models.linear import LABEL, Design, read_terms
from stormledger.models.normal_equations import NormalEquations, moment_sums
from stormledger.operators.casting import flags_to_int
from stormledger.operators.rows import drop_null_rows, filter_flag_true, keep_first
from stormledger.plans import cleaning
from stormledger.plans.features import add_date_features
from stormledger.plans.forecasting import PROGRAM_FLAGS
from stormledger.sources import files
from stormledger.sources.keyed_table import KeyedTable
from stormledger.sources.versions import VersionStore
from stormledger.streaming.runner import (
    StreamJob,
    update_running_totals,
    commit_batch,
    build_static_lookup,
    start_stream,
)

STREAM_DESIGN = Design(
    numbers=(
        *PROGRAM_FLAGS,
        "declaration_year",
        "incident_duration_days",
        "days_to_declaration",
    )
)

# The running sums are centered on these offsets, which must not change once a stream has state.
_FEATURE_OFFSETS = {
    **dict.fromkeys(STREAM_DESIGN.numbers, 0.0),
    "declaration_year": 2000.0,
}


def stream_model_updates(
    summaries: DataFrame, disasters: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Save a new model version after each micro-batch of summaries.

    `disasters` is the static output of `clean_declarations`. The least-squares sufficient statistics
    are kept as running totals: each batch adds its new examples and retracts those whose label it
    replaces. Every version is therefore an exact fit to all examples so far, without a full refit.
    """
    spark = summaries.sparkSession
    labels_table = KeyedTable(spark, files.join(folder, "labels"), [KEY])
    moments_table = KeyedTable(spark, files.join(folder, "sums"), ["model"])
    model_store = VersionStore(spark, files.join(folder, "models"))

    pa_disasters_df = cleaning.post_merge_clean(
        filter_flag_true(disasters, cleaning.PA_DECLARED)
    )
    features_df = flags_to_int(add_date_features(pa_disasters_df), PROGRAM_FLAGS)
    feature_columns = STREAM_DESIGN.numbers
    join_features = build_static_lookup(
        drop_null_rows(features_df.select(KEY, *feature_columns), feature_columns)
    )
    value_exprs = [
        *(f"({name} - {offset!r}D)" for name, offset in _FEATURE_OFFSETS.items()),
        LABEL,
    ]
    moment_exprs = moment_sums(value_exprs, weight="sign")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_batch(labels_table, batch_df, batch_id)
        examples_df = join_features(labels_table.differences(batch_id))
        increments_df = examples_df.agg(*moment_exprs).selectExpr("0 AS model", "*")
        update_running_totals(moments_table, increments_df, batch_id)
        if not model_store.has(batch_id):
            equations = NormalEquations.of_moments(
                moments_table.read(batch_id).first(), _FEATURE_OFFSETS
            )
            equations.solve(STREAM_DESIGN).save(spark, model_store.folder(batch_id))

    def read_latest_model() -> DataFrame:
        terms_df = read_terms(spark, model_store.folder(model_store.latest() or 0))
        return terms_df.selectExpr("term", "coefficient", "n_train AS n_examples")

    costs_df = cleaning.cast_summaries(summaries.where(cleaning.HAS_KEY))
    labels_df = costs_df.select(KEY, ROW_ID, log1p_clipped(TARGET).alias(LABEL))
    first_labels_df = keep_first(labels_df, [KEY], [ROW_ID]).drop(ROW_ID)
    return StreamJob(
        start_stream(first_labels_df, folder, process_batch, interval),
        read_latest_model,
    )
