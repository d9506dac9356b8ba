"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the input columns, regardless of their names, and empty input
produces empty output. Null text is treated as empty, and non-null ids always take precedence over
null ids. The three filter stages collapse rows with the same id and text into a single row.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from stormledger.llm import queries
from stormledger.llm.exact_dedup import drop_exact_duplicates
from stormledger.llm.mixing import mix_sources
from stormledger.llm.near_dedup import drop_near_duplicates
from stormledger.llm.quality import drop_low_quality
from stormledger.session import build_session
from stormledger.sources.scratch import leaving_only_its_result
from stormledger.sources.tables import read_named

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on those marked trusted in `labels`.

    Empty and very long texts are scored normally. If there are no trusted texts, all are kept.
    """
    return drop_low_quality(
        docs, queries.load_trusted_ids(spark, sf_dir), ~queries.is_quality_holdout()
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the largest id. Empty texts count as duplicates."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle similarity), keeping each cluster's smallest id.

    Texts with no words never match other texts and are all kept.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source reaches its target share of words.

    A null source is its own group. Texts with no words are dropped, and no text is truncated.
    """
    return mix_sources(docs, queries.TRAINING_MIX_CONFIG)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row, including repeated rows, to a training sequence.

    An empty text yields a single one-token chunk. Only texts longer than a sequence are split.
    """
    return queries.build_packing_layout(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    return _apply_stages(STAGES, spark, sf_dir)


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like `run`, but return the token ids of each packed sequence instead of its layout."""
    return queries.build_packed_sequences(_apply_stages(STAGES[:-1], spark, sf_dir))


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Build training sequences from a directory of documents and save them as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--master", help="Spark master, if not given by spark-submit")
    parser.add_argument(
        "--data", required=True, help="folder of the documents and their labels"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    args = parser.parse_args(argv)
    training_sequences(spark or build_session(args.master), args.data).write.parquet(
        args.output
    )


def _apply_stages(
    stages: Sequence[tuple[str, Stage]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    df = read_named(spark, sf_dir, "documents")
    for _, stage in stages:
        df = _run_materialized_stage(df, stage, sf_dir)
    return df


@leaving_only_its_result
def _run_materialized_stage(docs: DataFrame, stage: Stage, sf_dir: str) -> DataFrame:
    return stage(docs.sparkSession, docs, sf_dir)


if __name__ == "__main__":
    main()
