from pathlib import Path
from urllib.parse import urlparse

import pytest

from stormledger.concurrency import run_concurrently
from stormledger.settings import MAX_BROADCAST_BYTES
from stormledger.sources import scratch


def list_input_files(table: scratch.Measured) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in table.frame.inputFiles()]


def test_stage_writes_to_shared_storage_and_truncates_lineage(spark, frame, tmp_path):
    input_path = str(tmp_path / "input")
    frame("t string", ["abc", None]).write.parquet(input_path)
    staged = scratch.stage(spark.read.parquet(input_path))
    frame("t string", []).write.parquet(input_path, mode="overwrite")

    assert (staged.n_rows, staged.n_bytes, staged.frame.count()) == (2, 35, 2)
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_SETTING)
    assert all(path.is_relative_to(checkpoint_dir) for path in list_input_files(staged))


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.stormledger.neverSet")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert scratch.new_scratch_path(spark)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="all executors share"):
        scratch.new_scratch_path(spark)


def test_scratch_scope_deletes_only_its_own_tables(spark, frame):
    df = frame("x int", [1])
    staged_before = scratch.stage(df)
    with scratch.scratch_scope(spark):
        staged_in_scope = [
            scratch.stage(df),
            *run_concurrently(spark, lambda: scratch.stage(df)),
        ]
        paths = [path for table in staged_in_scope for path in list_input_files(table)]
        assert len(paths) == 2 and all(path.exists() for path in paths)
    staged_after = scratch.stage(df)

    assert not any(path.exists() for path in paths)
    assert staged_before.frame.count() == staged_after.frame.count() == 1


def test_size_bound_reflects_selected_columns(frame, set_conf):
    set_conf(MAX_BROADCAST_BYTES.key, 100)
    table = scratch.measure(
        frame("k string, note string", [("a", "x" * 500), ("é", None)])
    )
    assert not table.fits_broadcast()
    assert table.select("k").fits_broadcast() and table.select("k").n_bytes == 35
    assert table.renamed({"note": "text"}).select("text").n_bytes == 532


def test_decorated_operator_cleans_up_intermediate_files(frame):
    intermediate_paths = []

    @scratch.leaving_only_its_result
    def add(df, amount):
        staged = scratch.stage(df)
        intermediate_paths.extend(list_input_files(staged))
        return staged.frame.selectExpr(f"x + {amount} AS x")

    assert add(frame("x int", [1]), amount=2).collect() == [(3,)]
    assert intermediate_paths and not any(path.exists() for path in intermediate_paths)
