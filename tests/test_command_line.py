from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stormledger import cli
from stormledger.feeds import FEED_COLUMNS, SOURCES
from stormledger.queries import exploration
from stormledger.sources.workspace import Workspace
from tests.comparison import assert_matches_sql
from tests.odd_tables import write_rows
from tests.stated_results import REFERENCE_QUERIES


@pytest.fixture(scope="module")
def cleaned(spark, odd_dir, tmp_path_factory) -> Workspace:
    workspace = Workspace(str(tmp_path_factory.mktemp("workspace")))
    assert (
        cli.main(["clean", "--workspace", workspace.root, "--raw", odd_dir], spark) == 0
    )
    return workspace


def test_explore_overwrites_all_reports(spark, odd_dir, cleaned):
    spark.range(3).write.parquet(cleaned.report("box_stats"))
    assert cli.main(["explore", "--workspace", cleaned.root], spark) == 0
    index = spark.read.parquet(cleaned.report("exploration_index")).collect()
    assert len(index) == 22
    for name, *shape in index:
        assert pq.read_table(cleaned.report(name)).shape == tuple(shape)
        sql = REFERENCE_QUERIES[getattr(exploration, name)]
        assert_matches_sql(spark.read.parquet(cleaned.report(name)), sql, odd_dir)


def test_audit_quarantines_rows_with_all_columns(spark, odd_dir, cleaned):
    assert (
        cli.main(["audit", "--workspace", cleaned.root, "--raw", odd_dir], spark) == 0
    )
    for source in SOURCES:
        rejected = pq.read_table(cleaned.quarantine(source))
        assert rejected.column_names == ["row_id", *FEED_COLUMNS[source], "reason"]
        assert rejected.num_rows > 0


def test_train_saves_model_and_prints_metrics(spark, cleaned, capsys):
    assert cli.main(["train", "--workspace", cleaned.root], spark) == 0
    assert Path(cleaned.model("cost"), "_SUCCESS").exists()
    assert "baseline_mse" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "input_option", "index", "n_reports"),
    [
        ("compare-editions", "--data", "edition_index", 3),
        ("explore-projects", "--raw", "project_index", 11),
        ("evaluate", None, "evaluation_index", 3),
        ("budget", None, "budget_index", 2),
    ],
)
def test_report_job_writes_index_of_saved_reports(
    spark, odd_dir, cleaned, command, input_option, index, n_reports
):
    input_args = [input_option, odd_dir] if input_option else []
    assert cli.main([command, "--workspace", cleaned.root, *input_args], spark) == 0
    index_rows = spark.read.parquet(cleaned.report(index)).collect()
    assert len(index_rows) == n_reports
    for name, n_rows, n_columns in index_rows:
        assert (
            pq.read_table(cleaned.report(name)).shape == (n_rows, n_columns)
            and n_rows > 0
        )


def test_scenarios_require_trained_model(spark, odd_dir, workspace, caplog):
    def run_cli(*args: str) -> int:
        return cli.main([*args, "--workspace", workspace.root], spark)

    assert run_cli("clean", "--raw", odd_dir) == 0
    assert run_cli("scenarios") == 1 and "Train one first" in caplog.text
    assert run_cli("train") == 0 and run_cli("scenarios") == 0
    n_disasters = pq.read_table(workspace.processed_table("merged")).num_rows
    assert pq.read_table(workspace.report("cost_scenarios")).num_rows == 4 * n_disasters


def test_missing_input_or_failed_download_returns_nonzero_exit_code(
    spark, odd_dir, workspace, caplog
):
    assert cli.main(["transform", "--workspace", workspace.root], spark) == 1
    assert "Run the cleaning stage first" in caplog.text
    assert (
        cli.main(["ingest", "--workspace", workspace.root, "--data", odd_dir], spark)
        == 1
    )
    assert (
        cli.main(
            ["ingest", "--workspace", workspace.root, "--data", workspace.root], spark
        )
        == 1
    )
    assert "No table 'downloads'" in caplog.text


@pytest.mark.parametrize(
    "command", [["clean", "--raw"], ["stream", "merged", "--data"]]
)
def test_numeric_flags_are_parsed_only_when_configured(spark, tmp_path, command):
    for source in SOURCES:
        rows = [
            {"row_id": key, "disasterNumber": key, "paProgramDeclared": flag}
            for key, flag in enumerate(["1", "0", "True", "yes"])
        ]
        write_rows(source, rows, tmp_path / "feeds" / f"{source}.parquet" / "0.parquet")

    def get_pa_declared_keys(workspace: str, *options: str) -> list[int]:
        paths = [str(tmp_path / "feeds"), "--workspace", str(tmp_path / workspace)]
        args = cli.build_parser().parse_args([*command, *paths, *options])
        return sorted(row.disasterNumber for row in args.run(spark, args).collect())

    assert get_pa_declared_keys("plain") == [2]
    assert get_pa_declared_keys("numeric", "--true-word", "1", "--false-word", "0") == [
        0,
        2,
    ]
