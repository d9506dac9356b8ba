"""Read and write Parquet directories bucketed by key, so joins on that key do not shuffle them.

Spark reads bucketing metadata only from its catalog, so each function temporarily registers the
directory as an external table and drops the catalog entry afterwards.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stormledger.functions.names import quoted, sql_text
from stormledger.settings import get_shuffle_partitions
from stormledger.sources import files
from stormledger.sources.scratch import new_scratch_path


def write_bucketed(
    df: DataFrame,
    path: str,
    bucket_keys: Sequence[str],
    n_buckets: int,
    sort_by: Sequence[str],
) -> None:
    """Overwrite `path` with one sorted file per non-empty bucket."""
    writer = (
        df.repartition(n_buckets, *bucket_keys)
        .write.bucketBy(n_buckets, *bucket_keys)
        .sortBy(*sort_by)
    )
    with _temp_table_name(df.sparkSession) as table_name:
        location = files.qualify_path(df.sparkSession, path)
        writer.saveAsTable(
            table_name, format="parquet", mode="overwrite", path=location
        )


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bucket_keys: Sequence[str],
    n_buckets: int,
) -> DataFrame:
    """Read a directory written by `write_bucketed`. Filters on the key enable bucket pruning."""
    with _temp_table_name(spark) as table_name:
        spark.sql(f"""
            CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet
            CLUSTERED BY ({", ".join(map(quoted, bucket_keys))}) INTO {n_buckets} BUCKETS
            LOCATION {sql_text(files.qualify_path(spark, path))}""")
        return spark.table(table_name)


def materialize_bucketed(df: DataFrame, bucket_key: str) -> DataFrame:
    """Materialize `df` in buckets without a shuffle, so grouping by `bucket_key` also avoids one.

    Each task writes one file per bucket it holds, so this works best when each input partition
    has few distinct key values.
    """
    spark = df.sparkSession
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    n_buckets = min(get_shuffle_partitions(spark), max_buckets)
    path = files.qualify_path(spark, new_scratch_path(spark))
    with _temp_table_name(spark) as table_name:
        df.write.bucketBy(n_buckets, bucket_key).saveAsTable(
            table_name, format="parquet", path=path
        )
    return read_bucketed(spark, path, df.schema, [bucket_key], n_buckets)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"stormledger_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
