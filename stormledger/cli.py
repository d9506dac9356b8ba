"""Run a job from the command line. Jobs hand tables to one another through a workspace folder."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stormledger.feeds import (
    DECLARATIONS,
    DISASTER_SUMMARIES,
    PUBLIC_ASSISTANCE,
    SOURCES,
)
from stormledger.plans import (
    budgeting,
    cleaning,
    editions,
    end_to_end,
    evaluation,
    exploration,
    features,
    forecasting,
    ingestion,
    projects,
    quality,
    updates,
)
from stormledger.session import build_session
from stormledger.sources.downloads import Downloads
from stormledger.sources.tables import read_named, save_table
from stormledger.sources.workspace import Workspace
from stormledger.streaming import totals
from stormledger.streaming.cleaning import stream_cleaning, stream_collapse_declarations
from stormledger.streaming.ingestion import stream_ingest_records
from stormledger.streaming.model_updates import stream_model_updates
from stormledger.streaming.runner import read_stream

logger = logging.getLogger(__name__)

# Each streaming job, with the tables that it streams and those that it holds fixed.
_STREAMS = {
    "records": (stream_ingest_records, ["download_records"], ["downloads"]),
    "declarations": (stream_collapse_declarations, [DECLARATIONS], []),
    "merged": (stream_cleaning, SOURCES, []),
    "revised-totals": (totals.stream_revised_totals, ["project_updates"], []),
    "daily-updates": (totals.stream_daily_updates, ["project_updates"], []),
    "yearly-totals": (
        totals.stream_yearly_obligations,
        [PUBLIC_ASSISTANCE],
        [DECLARATIONS],
    ),
    "model": (stream_model_updates, [DISASTER_SUMMARIES], [DECLARATIONS]),
}


def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Land the downloads in the raw zone."""
    downloads = Downloads.read(spark, args.data)
    strict = not args.allow_failed
    if args.source:
        return ingestion.ingest_source(downloads, args.source, args.workspace, strict)
    return ingestion.run_ingestion(downloads, args.workspace, strict)


def ingest_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Land CSV files in the raw zone."""
    paths = {source: vars(args)[source] for source in SOURCES if vars(args)[source]}
    return ingestion.ingest_files(spark, paths, args.workspace)


def compare_editions(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the records, columns and totals that changed between downloads."""
    return editions.run_snapshot_reports(
        Downloads.read(spark, args.data), args.workspace
    )


def clean(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean and merge the raw tables into one row per disaster."""
    return cleaning.run_cleaning(
        spark, args.workspace, args.raw, flag_words=_words(args)
    ).table


def audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Save the data quality reports and quarantine the rows that cleaning leaves out."""
    return quality.run_audit(_load_raw_feeds(spark, args), args.workspace)


def transform(spark: SparkSession, args: Namespace) -> DataFrame:
    """Turn the merged table into the feature table."""
    return features.run_transform(spark, args.workspace, args.table).table


def transform_new(spark: SparkSession, args: Namespace) -> DataFrame:
    """Prepare recent disasters with the codes and medians of the earlier ones."""
    merged = features.load_merged(spark, args.workspace)
    prepared = features.encode_new_disasters(merged, args.workspace, args.cutoff)
    return save_table(prepared, args.workspace.new_features)


def explore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Save the exploratory reports on the merged table."""
    return exploration.run_exploration(spark, args.workspace)


def explore_projects(spark: SparkSession, args: Namespace) -> DataFrame:
    """Save the reports on the individual funded projects."""
    return projects.run_project_reports(
        _load_project_feed(spark, args), args.workspace, args.as_of
    )


def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train, evaluate and save the cost model."""
    return forecasting.train_cost_model(spark, args.workspace).metrics


def train_on_indicators(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train the cost model with socio-economic figures in place of the state."""
    merged = features.load_merged(spark, args.workspace)
    indicators = read_named(spark, args.data, "state_indicators")
    return forecasting.train_indicator_model(merged, indicators, args.workspace).metrics


def train_on_projects(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train the model of a single project's cost."""
    merged = features.load_merged(spark, args.workspace)
    examples = projects.build_project_features(_load_project_feed(spark, args), merged)
    return forecasting.train_project_model(examples, args.workspace).metrics


def evaluate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cross-validate the cost model, rank its predictors and measure their drift."""
    return evaluation.run_evaluation(spark, args.workspace)


def backtest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the cost model's errors per year when it is trained on earlier years only."""
    merged = features.load_merged(spark, args.workspace)
    return evaluation.backtest_by_year(merged, args.workspace).metrics


def forecast(spark: SparkSession, args: Namespace) -> DataFrame:
    """Estimate the cost of the disasters that have none on record yet."""
    merged = features.load_merged(spark, args.workspace)
    return forecasting.forecast_pending_costs(merged, args.workspace)


def budget(spark: SparkSession, args: Namespace) -> DataFrame:
    """Give cost ranges and budgets per state for the disasters that have no cost on record yet."""
    return budgeting.run_budgeting(spark, args.workspace)


def scenarios(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the what-if scenarios through the saved cost model."""
    return forecasting.run_scenarios(spark, args.workspace)


def run_all(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest, clean and transform, resuming where an earlier run stopped."""
    downloads = Downloads.read(spark, args.data)
    return end_to_end.run_end_to_end(downloads, args.workspace, _words(args)).features


def update(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply project updates and refresh the disasters that they touch."""
    if updates.get_disaster_table(spark, args.workspace).version() is None:
        updates.initialize_disaster_table(_load_raw_feeds(spark, args), args.workspace)
    updates.upsert_projects(
        read_named(spark, args.data, "project_updates"), args.workspace
    )
    return updates.refresh_merged(spark, args.workspace).read()


def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep a table current from arriving files, resuming where an earlier run stopped."""
    start, streamed, fixed = _STREAMS[args.job]
    inputs = {
        name: read_stream(spark, args.data, name, args.files_per_batch)
        for name in streamed
    }
    inputs |= {name: read_named(spark, args.data, name) for name in fixed}
    if DECLARATIONS in inputs:
        inputs[DECLARATIONS] = _words(args).translate(inputs[DECLARATIONS])
    if DECLARATIONS in fixed:
        inputs[DECLARATIONS] = cleaning.clean_declarations(inputs[DECLARATIONS])
    return start(
        *inputs.values(), args.workspace.path("streams", args.job), args.interval
    ).result()


def build_parser() -> argparse.ArgumentParser:
    """One subcommand per job function above, named after it and described by its docstring."""
    parser = argparse.ArgumentParser(prog="stormledger", description=__doc__)
    parser.add_argument("--master", help="Spark master, if not given by spark-submit")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, data: bool = False, raw: bool = False
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        sub.add_argument(
            "--workspace", type=Workspace, required=True, help="folder for outputs"
        )
        if data:
            sub.add_argument(
                "--data", required=True, help="folder of <table>.parquet inputs"
            )
        if raw:
            sub.add_argument(
                "--raw", help="folder of the three raw tables (default: the raw zone)"
            )
        if run in (clean, audit, run_all, update, stream):
            for value in ("true", "false"):
                meaning = f"a further word that the declarations use for {value}"
                sub.add_argument(
                    f"--{value}-word", action="append", default=[], help=meaning
                )
        return sub

    sub = command(ingest, data=True)
    sub.add_argument("--source", choices=SOURCES, help="land only this source")
    sub.add_argument(
        "--allow-failed", action="store_true", help="only log failed downloads"
    )
    sub = command(ingest_files)
    for source in SOURCES:
        sub.add_argument(f"--{source.replace('_', '-')}", metavar="CSV")
    command(compare_editions, data=True)
    command(clean, raw=True)
    command(audit, raw=True)
    command(transform).add_argument(
        "--table", default=cleaning.MERGED_TABLE_NAME, help="the input's name"
    )
    sub = command(transform_new)
    sub.add_argument(
        "--cutoff", type=date.fromisoformat, required=True, help="the first new day"
    )
    command(explore)
    sub = command(explore_projects, raw=True)
    sub.add_argument(
        "--as-of", type=date.fromisoformat, help="the day to value obligations at"
    )
    command(train)
    command(train_on_indicators, data=True)
    command(train_on_projects, raw=True)
    for run in (evaluate, backtest, forecast, budget, scenarios):
        command(run)
    command(run_all, data=True)
    command(update, data=True, raw=True)
    sub = command(stream, data=True)
    sub.add_argument("job", choices=_STREAMS)
    sub.add_argument(
        "--interval", help="keep running, with a batch every so often: '1 minute'"
    )
    sub.add_argument("--files-per-batch", type=int)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, show the first rows of its result, and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("stormledger").setLevel(logging.INFO)
    try:
        args.run(spark or build_session(args.master), args).show()
    except (FileNotFoundError, ingestion.IngestionError) as error:
        logger.error("%s", error)
        return 1
    return 0


def _load_raw_feeds(spark: SparkSession, args: Namespace) -> dict[str, DataFrame]:
    return _words(args).translate_feeds(
        ingestion.load_feeds(spark, args.raw or args.workspace.raw)
    )


def _words(args: Namespace) -> cleaning.FlagWords:
    return cleaning.FlagWords(args.true_word, args.false_word)


def _load_project_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    return ingestion.load_feed(spark, args.raw or args.workspace.raw, PUBLIC_ASSISTANCE)
