"""Test streaming jobs with out-of-order rows across micro-batches and a restart after failure."""

import random
import threading
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from stormledger.feeds import (
    DECLARATIONS,
    DISASTER_SUMMARIES,
    KEY,
    PUBLIC_ASSISTANCE,
    SOURCES,
    STREAM_SCHEMAS,
)
from stormledger.operators.columns import conform_to_schema
from stormledger.plans.cleaning import clean_declarations
from stormledger.queries import cleaning_sql, ingestion_sql, streams_sql
from stormledger.settings import MAX_BROADCAST_BYTES
from stormledger.sources.scratch import stage
from stormledger.sources.tables import read_named
from stormledger.streaming import cleaning, ingestion, model_updates, runner, totals
from tests.comparison import assert_matches_sql
from tests.least_squares import COST_EXAMPLES, assert_least_squares, load_examples
from tests.odd_tables import write_rows
from tests.work import measured_work

N_BATCHES = 3


@pytest.fixture
def run_with_a_stop(spark, odd_tables, tmp_path, monkeypatch):
    """Run a job, fail it once between writing and committing its second batch, then restart it."""
    failure_injected = threading.Event()

    def start_failing_stream(changes, folder, on_batch, interval):
        def write_then_fail_once(batch_df, batch_id):
            on_batch(batch_df, batch_id)
            if batch_id == 1 and not failure_injected.is_set():
                failure_injected.set()
                raise RuntimeError("planned stop")

        return runner.start_stream(changes, folder, write_then_fail_once, interval)

    def run(start, stream_names, *static_dfs):
        monkeypatch.setattr(f"{start.__module__}.start_stream", start_failing_stream)
        for name in stream_names:
            rows = random.Random(5).sample(odd_tables[name], len(odd_tables[name]))
            for i in range(N_BATCHES):
                write_rows(
                    name,
                    rows[i::N_BATCHES],
                    tmp_path / f"{name}.parquet" / f"{i}.parquet",
                )

        def run_job():
            streams = [
                runner.read_stream(spark, str(tmp_path), name, 1)
                for name in stream_names
            ]
            return start(*streams, *static_dfs, str(tmp_path / "job")).result()

        with pytest.raises(StreamingQueryException, match="planned stop"):
            run_job()
        return run_job()

    return run


@pytest.fixture
def disasters(spark, odd_dir):
    return clean_declarations(read_named(spark, odd_dir, DECLARATIONS))


def test_collapsed_declarations(run_with_a_stop, odd_dir):
    result = run_with_a_stop(cleaning.stream_collapse_declarations, [DECLARATIONS])
    assert_matches_sql(result, cleaning_sql.DECLARED_DISASTERS, odd_dir)


def test_merged_table(run_with_a_stop, odd_dir):
    assert_matches_sql(
        run_with_a_stop(cleaning.stream_cleaning, SOURCES), cleaning_sql.MERGED, odd_dir
    )


def test_revised_totals(run_with_a_stop, odd_dir):
    result = run_with_a_stop(totals.stream_revised_totals, ["project_updates"])
    assert_matches_sql(result, streams_sql.REVISED_TOTALS, odd_dir)


def test_daily_updates(run_with_a_stop, odd_dir):
    result = run_with_a_stop(totals.stream_daily_updates, ["project_updates"])
    assert_matches_sql(result, streams_sql.DAILY_UPDATES, odd_dir)


def test_yearly_obligations(run_with_a_stop, disasters, odd_dir):
    result = run_with_a_stop(
        totals.stream_yearly_obligations, [PUBLIC_ASSISTANCE], disasters
    )
    assert_matches_sql(result, streams_sql.YEARLY_OBLIGATIONS, odd_dir)


def test_ingested_records(spark, run_with_a_stop, odd_dir, tmp_path):
    downloads_df = read_named(spark, odd_dir, "downloads")
    result = run_with_a_stop(
        ingestion.stream_ingest_records, ["download_records"], downloads_df
    )
    assert_matches_sql(result, ingestion_sql.INGESTED_RECORD_COUNTS, odd_dir)

    def read_output(name: str):
        return ingestion.read_ingested(spark, str(tmp_path / "job"), name)

    projects = read_output(PUBLIC_ASSISTANCE)
    latest = projects.where("download_id = 5").drop(
        "download_id", "record_id", "source", "extra"
    )
    assert_matches_sql(latest, ingestion_sql.LANDED_PROJECTS, odd_dir)
    assert list(projects.where("download_id = 2").first().extra) == ["Repair.Cost, net"]
    other_source_row = read_output(ingestion.OTHER_SOURCES).orderBy("record_id").first()
    assert other_source_row.extra == {"id": "1", "id#1": "2", "note": "a"}
    assert sorted(
        read_output(ingestion.QUARANTINE)["download_id", "reason", "csv_text"].collect()
    ) == [
        (7, "too_many_fields", "1,2,b,"),
        (8, "unclosed_quote", '1,"2"",b'),
        (9, "http_error", "1,2,a"),
        (10, "no_header", "1,2,a"),
        (99, "unknown_download", "1,2,a"),
    ]


def test_model_updates(run_with_a_stop, disasters, odd_dir, odd_tables, tmp_path):
    result = run_with_a_stop(
        model_updates.stream_model_updates, [DISASTER_SUMMARIES], disasters
    )
    design = model_updates.STREAM_DESIGN
    terms = result.toPandas().set_index("term")
    rows = load_examples(COST_EXAMPLES, odd_dir).dropna(subset=list(design.numbers))
    rows = rows[rows.index.isin([row[KEY] for row in odd_tables[DISASTER_SUMMARIES]])]

    slopes = terms.coefficient[list(design.numbers)]
    assert_least_squares(
        terms.coefficient.intercept + rows[slopes.index] @ slopes, rows, rows, design
    )
    assert terms.n_examples.tolist() == [len(rows)] * 7
    assert len(list(Path(tmp_path, "job", "models").iterdir())) == N_BATCHES


def test_static_lookup_stores_only_its_own_columns(spark, frame):
    enrich = runner.build_static_lookup(
        frame(f"{KEY} long, state string", [(1, "a"), (2, "b")])
    )
    joined_df = enrich(frame(f"{KEY} long", [2, 3]))
    assert joined_df.collect() == [(2, "b")]
    stored_df = spark.read.parquet(*joined_df.inputFiles(), mergeSchema=True)
    assert set(stored_df.columns) == {KEY, "state"}


def test_staged_files_are_deleted_after_batch(spark, odd_dir, tmp_path):
    staged_files = []

    def on_batch(batch_df, batch_id):
        staged_files.extend(
            urlparse(uri).path for uri in stage(batch_df).frame.inputFiles()
        )

    summaries = runner.read_stream(spark, odd_dir, DISASTER_SUMMARIES)
    runner.start_stream(summaries, str(tmp_path), on_batch).awaitTermination()
    assert staged_files and not any(Path(path).exists() for path in staged_files)


def test_backlog_exceeding_max_batch_size_is_fully_processed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "_MAX_BATCH_BYTES", 1)
    for key in range(2):
        row = {"row_id": key, KEY: key}
        write_rows(
            DECLARATIONS, [row], tmp_path / f"{DECLARATIONS}.parquet" / f"{key}.parquet"
        )
    declarations = runner.read_stream(spark, str(tmp_path), DECLARATIONS)
    job = cleaning.stream_collapse_declarations(declarations, str(tmp_path / "job"))
    assert job.result().count() == 2 and job.query.lastProgress.batchId == 1


def test_late_rows_insert_update_and_delete_disaster(spark, tmp_path):
    def append_row(source: str, row_id: int, **values) -> None:
        row = {"row_id": row_id, KEY: 1, **values}
        write_rows(source, [row], tmp_path / f"{source}.parquet" / f"{row_id}.parquet")

    def run_and_collect() -> list:
        streams = [
            runner.read_stream(spark, str(tmp_path), source) for source in SOURCES
        ]
        merged_df = cleaning.stream_cleaning(*streams, str(tmp_path / "job")).result()
        return merged_df.select("totalObligatedAmountPa", "projectAmount").collect()

    (tmp_path / f"{DECLARATIONS}.parquet").mkdir()
    append_row(PUBLIC_ASSISTANCE, 1, projectAmount="5")
    append_row(DISASTER_SUMMARIES, 9, totalObligatedAmountPa="900")
    assert run_and_collect() == []
    append_row(DECLARATIONS, 1, declarationDate="2020-02-02", paProgramDeclared="True")
    append_row(DISASTER_SUMMARIES, 3, totalObligatedAmountPa="300")
    assert run_and_collect() == [(300, 5)]
    append_row(DECLARATIONS, 2, declarationDate="2020-01-01", paProgramDeclared="False")
    assert run_and_collect() == []


def test_ingestion_reads_each_record_once(spark, odd_dir, odd_tables, tmp_path):
    records = runner.read_stream(spark, odd_dir, "download_records")
    downloads_df = read_named(spark, odd_dir, "downloads")
    job = ingestion.stream_ingest_records(records, downloads_df, str(tmp_path))
    job.result()
    assert job.query.lastProgress.numInputRows == len(odd_tables["download_records"])


@pytest.mark.parametrize(
    ("start", "name", "n_fixed"),
    [
        (totals.stream_revised_totals, "project_updates", 0),
        (totals.stream_yearly_obligations, PUBLIC_ASSISTANCE, 1),
        (model_updates.stream_model_updates, DISASTER_SUMMARIES, 1),
    ],
)
def test_small_batch_does_not_shuffle_stored_tables(
    spark, tmp_path, set_conf, start, name, n_fixed
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf(MAX_BROADCAST_BYTES.key, 20_000)

    def generate_feed(feed: str, n_rows: int):
        df = spark.range(0, n_rows, 1, 1).selectExpr(
            *(
                f"id AS {id_col}"
                for id_col in ("id", "row_id", "update_id", "pwNumber", KEY)
            ),
            *(
                f"'2020-01-01' AS {date_col}"
                for date_col in ("declarationDate", "incidentBeginDate")
            ),
            "'True' AS paProgramDeclared",
        )
        return conform_to_schema(
            df, {f.name: f.dataType.simpleString() for f in STREAM_SCHEMAS[feed]}
        )

    def append_batch(n_rows: int) -> None:
        generate_feed(name, n_rows).write.parquet(
            str(tmp_path / f"{name}.parquet"), mode="append"
        )

    append_batch(30_000)
    static_dfs = [clean_declarations(generate_feed(DECLARATIONS, 30_000))] * n_fixed
    stream_df = runner.read_stream(spark, str(tmp_path), name)
    query = start(
        stream_df, *static_dfs, str(tmp_path / "job"), "100 milliseconds"
    ).query
    try:
        query.processAllAvailable()
        with measured_work(spark) as metrics:
            append_batch(300)
            query.processAllAvailable()
    finally:
        query.stop()
    assert 300 <= metrics.rows_shuffled < 4000
