import csv
import io
from pathlib import Path

import pandas as pd
import pytest

from stormledger.feeds import (
    DECLARATIONS,
    DISASTER_SUMMARIES,
    PUBLIC_ASSISTANCE,
    SOURCES,
)
from stormledger.plans import end_to_end, ingestion
from stormledger.plans.ingestion import IngestionError
from stormledger.sources.downloads import Downloads
from stormledger.sources.tables import read_csv
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def downloads(spark, odd_dir) -> Downloads:
    return Downloads.read(spark, odd_dir)


def only(downloads: Downloads, condition: str) -> Downloads:
    return Downloads(downloads.log.where(condition), downloads.records)


def landed_row_ids(workspace, source: str) -> list[int]:
    parts = Path(workspace.raw_table(source)).glob("*.csv")
    readers = [
        csv.DictReader(io.StringIO(p.read_text(newline=""), newline="")) for p in parts
    ]
    return sorted(int(row["row_id"]) for reader in readers for row in reader)


def record_ids(odd_tables, download_id: int) -> list[int]:
    records = odd_tables["download_records"]
    return sorted(
        r["record_id"]
        for r in records
        if r["download_id"] == download_id and r["csv_text"]
    )


def test_ingests_valid_downloads_before_raising_all_failures(
    downloads, odd_tables, workspace
):
    with pytest.raises(IngestionError) as exc_info:
        ingestion.run_ingestion(downloads, workspace)
    assert exc_info.value.sources == sorted([*SOURCES, "../Declarations"])
    failures_df = exc_info.value.report.where("status = 'failed'")
    assert dict(failures_df.select("download_id", "reason").collect()) == {
        7: "too_many_fields",
        8: "unclosed_quote",
        9: "http_error",
        10: "no_header",
        11: "no_header",
        12: "unknown_source",
    }
    for download_id, source in enumerate(SOURCES, start=4):
        assert landed_row_ids(workspace, source) == record_ids(odd_tables, download_id)


def test_failed_download_preserves_existing_raw_table(downloads, odd_tables, workspace):
    ingestion.run_ingestion(only(downloads, "download_id <= 3"), workspace)
    ingestion.run_ingestion(
        only(downloads, "download_id >= 6"), workspace, strict=False
    )
    assert landed_row_ids(workspace, PUBLIC_ASSISTANCE) == record_ids(odd_tables, 2)
    assert landed_row_ids(workspace, DISASTER_SUMMARIES) == record_ids(odd_tables, 6)


def test_ingest_source_writes_only_requested_source(downloads, workspace):
    ingestion.ingest_source(downloads, DECLARATIONS, workspace, strict=False)
    assert [path.name for path in Path(workspace.raw).iterdir()] == ["declarations.csv"]
    with pytest.raises(
        ValueError, match="'projects'.*declarations, public_assistance, disaster_"
    ):
        ingestion.ingest_source(downloads, "projects", workspace)


def test_load_raw_returns_inferred_schemas_with_tables(spark, downloads, workspace):
    ingestion.run_ingestion(only(downloads, "download_id <= 3"), workspace)
    loaded = ingestion.load_raw(spark, workspace.raw)
    schema_rows = loaded.schemas.orderBy("position").collect()
    for source, df in loaded.tables.items():
        assert df.dtypes[1:] == [
            (r.column_name, r.data_type) for r in schema_rows if r.source == source
        ]
    assert ("pwNumber", "bigint") in loaded.tables[PUBLIC_ASSISTANCE].dtypes


def test_unreadable_file_does_not_block_other_sources(spark, workspace, tmp_path):
    (tmp_path / "good.csv").write_text(
        'disasterNumber,title\n1,"two\nlines"\n2,NA\n3\n'
    )
    paths = {
        DECLARATIONS: str(tmp_path / "absent.csv"),
        PUBLIC_ASSISTANCE: str(tmp_path / "good.csv"),
    }
    with pytest.raises(IngestionError, match="declarations$") as exc_info:
        ingestion.ingest_files(spark, paths, workspace)
    assert exc_info.value.report.collect() == [
        (DECLARATIONS, "failed", None, None),
        (PUBLIC_ASSISTANCE, "landed", 3, 2),
    ]
    raw_df = read_csv(spark, workspace.raw_table(PUBLIC_ASSISTANCE)).drop("row_id")
    assert raw_df.collect() == [("1", "two\nlines"), ("2", None), ("3", None)]


@pytest.mark.parametrize("damaged", ["a,b\n1,2\n1,2,3\n", 'a,b\n1,"2\n', ""])
def test_malformed_file_preserves_existing_raw_table(
    spark, workspace, tmp_path, damaged
):
    # The malformed inputs are synthetic: an extra field, an unclosed quote and a missing header.
    def ingest(filename: str, content: str) -> None:
        (tmp_path / filename).write_text(content)
        ingestion.ingest_files(
            spark, {DECLARATIONS: str(tmp_path / filename)}, workspace
        )

    ingest("sound.csv", "\ufeffa,b\r\n7,8\r\n")
    with pytest.raises(IngestionError, match="declarations$"):
        ingest("damaged.csv", damaged)
    assert read_csv(spark, workspace.raw_table(DECLARATIONS))["a", "b"].collect() == [
        ("7", "8")
    ]


def test_interrupted_run_resumes_from_incomplete_stage(
    downloads, workspace, monkeypatch
):
    def interrupt_transform(spark, workspace):
        Path(workspace.features, "_temporary").mkdir(parents=True)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(end_to_end, "run_transform", interrupt_transform)
        end_to_end.run_end_to_end(downloads, workspace)

    resumed_run = end_to_end.run_end_to_end(downloads, workspace)
    feature_rows = resumed_run.features.collect()
    assert resumed_run.stages_run == ["transform"] and feature_rows
    assert end_to_end.run_end_to_end(downloads, workspace).stages_run == []

    # Changed inputs trigger a full rerun. Only a failed download differs, so the output matches.
    full_run = end_to_end.run_end_to_end(only(downloads, "download_id < 12"), workspace)
    assert full_run.stages_run == ["ingestion", "cleaning", "transform"]
    assert_same_rows(full_run.features.collect(), feature_rows)


def test_run_fails_when_source_was_never_ingested(downloads, workspace):
    with pytest.raises(IngestionError, match="ingest: public_assistance$"):
        end_to_end.run_end_to_end(
            only(downloads, "download_id NOT IN (2, 5)"), workspace
        )


def test_ingestion_error_lists_all_failed_sources(frame, downloads, workspace):
    sources = [f"unknown {i:03}" for i in range(150)]
    schema = "download_id bigint, source string, http_status int, header string"
    log_df = frame(
        schema, [(1000 + i, source, 200, "a") for i, source in enumerate(sources)]
    )
    with pytest.raises(IngestionError) as exc_info:
        ingestion.run_ingestion(Downloads(log_df, downloads.records), workspace)
    assert exc_info.value.sources == sources


@pytest.mark.parametrize("extension", ["csv", "parquet"])
def test_row_order_follows_file_names_regardless_of_size(spark, tmp_path, extension):
    table_dir = tmp_path / "my feeds" / f"{DISASTER_SUMMARIES}.{extension}"
    table_dir.mkdir(parents=True)
    for number, keys in enumerate([range(3), range(3, 900), range(900, 950)]):
        write = getattr(pd.DataFrame({"disasterNumber": keys}), f"to_{extension}")
        write(table_dir / f"part {number} é%.{extension}", index=False)
    df = ingestion.load_feed(spark, str(table_dir.parent), DISASTER_SUMMARIES)
    assert [key for _, key in sorted(df.collect())] == list(range(950))
