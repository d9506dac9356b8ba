"""Run a corpus query on a directory of `<table>.parquet` inputs and save the result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from stormledger.llm import queries
from stormledger.session import build_session

_QUERIES = (
    queries.warc_round_trip,
    queries.languages,
    queries.quality_scores,
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.line_dedup,
    queries.similar_embeddings,
    queries.token_counts,
    queries.source_mix,
    queries.sequence_packing,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="stormledger.llm", description=__doc__)
    parser.add_argument("--master", help="Spark master, if not given by spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for query in _QUERIES:
        help_text = query.__doc__.replace("%", "%%")
        sub = subparsers.add_parser(query.__name__.replace("_", "-"), help=help_text)
        sub.set_defaults(query=query)
        sub.add_argument(
            "--data", dest="data_dir", required=True, help="folder of inputs"
        )
        sub.add_argument("--output", required=True, help="a new folder for the result")
        if query is queries.token_counts:
            sub.add_argument(
                "--cache", dest="cache_path", help="folder of earlier counts"
            )

    options = vars(parser.parse_args(argv))
    master, query, output = (
        options.pop(name) for name in ("master", "query", "output")
    )
    query(spark or build_session(master), **options).write.parquet(output)


if __name__ == "__main__":
    main()
