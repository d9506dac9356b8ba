"""Resumable end-to-end pipeline from downloads to features.

Each completed stage writes an empty marker file to its output directories, named with a
fingerprint of the input downloads. Overwriting a directory deletes its marker, so partial output
or output from different downloads is never treated as complete.
"""

import hashlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.feeds import SOURCES
from stormledger.plans.cleaning import MERGED_TABLE_NAME, FlagWords, run_cleaning
from stormledger.plans.features import run_transform
from stormledger.plans.ingestion import IngestionError, run_ingestion
from stormledger.sources import files
from stormledger.sources.downloads import Downloads
from stormledger.sources.tables import write_parquet
from stormledger.sources.workspace import Workspace

logger = logging.getLogger(__name__)

DOWNLOAD_REPORT = "downloads"


@dataclass(frozen=True)
class EndToEndResult:
    """The saved feature table, including its key, and the stages executed in this run."""

    features: DataFrame
    stages_run: list[str]


def run_end_to_end(
    downloads: Downloads, workspace: Workspace, flag_words: FlagWords = FlagWords()
) -> EndToEndResult:
    """Ingest, clean and transform, skipping stages already completed for these downloads.

    Failed downloads are logged and listed in the `downloads` report. They fail the run only if
    a source is left without a complete raw table.
    """
    spark = downloads.log.sparkSession
    marker_name = f"_FINISHED_{_fingerprint(downloads, flag_words)}"
    raw_tables = [workspace.raw_table(source) for source in SOURCES]
    stages_run = []

    def ingest() -> None:
        report = run_ingestion(downloads, workspace, strict=False)
        write_parquet(report, workspace.report(DOWNLOAD_REPORT))
        missing = [
            s
            for s in SOURCES
            if not files.is_write_complete(spark, workspace.raw_table(s))
        ]
        if missing:
            raise IngestionError(missing, report)

    def clean() -> None:
        run_cleaning(spark, workspace, flag_words=flag_words)

    def run_if_needed(
        stage: str, output_dirs: Sequence[str], run: Callable[[], object]
    ) -> None:
        marker_paths = [
            files.join(output_dir, marker_name) for output_dir in output_dirs
        ]
        if all(files.exists(spark, path) for path in marker_paths):
            logger.info("The %s stage is already finished", stage)
            return
        run()
        for path in marker_paths:
            files.touch(spark, path)
        stages_run.append(stage)

    run_if_needed("ingestion", [*raw_tables, workspace.report(DOWNLOAD_REPORT)], ingest)
    run_if_needed("cleaning", [workspace.processed_table(MERGED_TABLE_NAME)], clean)
    run_if_needed(
        "transform",
        [workspace.keyed_features, workspace.features],
        lambda: run_transform(spark, workspace),
    )
    return EndToEndResult(spark.read.parquet(workspace.keyed_features), stages_run)


def _fingerprint(downloads: Downloads, flag_words: FlagWords) -> str:
    """Return a hash of the inputs that changes when a download or record is added.

    Records are immutable, so their text does not need to be read.
    """

    def compute_checksum(df: DataFrame, *columns: str) -> DataFrame:
        return df.agg(F.count("*"), F.bit_xor(F.xxhash64(*columns)))

    log_checksum = compute_checksum(
        downloads.log, "download_id", "source", "http_status", "header"
    )
    records_checksum = compute_checksum(downloads.records, "download_id", "record_id")
    checksums = sorted(
        str(tuple(row)) for row in log_checksum.union(records_checksum).collect()
    )
    aliases = sorted(flag_words.true), sorted(flag_words.false)
    return hashlib.sha256(f"{checksums}{aliases}".encode()).hexdigest()[:16]
