"""Readers and writers for CSV and Parquet tables."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stormledger.functions.csv_text import null_if_missing
from stormledger.functions.parsing import parse_as
from stormledger.sources import files

# By default Spark escapes quotes with a backslash, trims text and drops quoted NUL characters.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Cap the rows per output file, since `read_csv` reads each file in a single task by default.
_MAX_CSV_FILE_ROWS = 500_000


class MissingInputError(FileNotFoundError):
    """Raised when a table expected from an upstream stage is missing."""

    def __init__(self, name: str, folder: str, stage: str):
        super().__init__(f"No table '{name}' in {folder}. Run the {stage} stage first.")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV with a header as string columns, converting missing-value tokens to null.

    Columns in `schema` are parsed to their declared types using `functions.parsing`; without a
    schema, use `infer_types`. All files in a folder must have the same header, or the read fails.
    If no field contains a line break, pass `multiline=False` so that files can be split across
    tasks.
    """
    reader = spark.read.options(**_CSV_DIALECT, multiLine=multiline)
    raw_df = reader.csv(path)
    if len(raw_df.inputFiles()) > 1:
        raw_df = reader.csv(path, raw_df.schema, enforceSchema=False)
    df = raw_df.withColumns({name: null_if_missing(name) for name in raw_df.columns})
    typed_fields = [field for field in schema or () if field.name in df.columns]
    return df.withColumns(
        {field.name: parse_as(field.name, field.dataType) for field in typed_fields}
    )


def write_csv(df: DataFrame, path: str) -> str:
    """Overwrite `path` with a folder of CSV files with headers, and return the path."""
    if df.columns:
        writer = df.write.options(**_CSV_DIALECT, maxRecordsPerFile=_MAX_CSV_FILE_ROWS)
        writer.csv(path, mode="overwrite")
    else:
        # The CSV writer rejects an empty schema, but existing output must still be overwritten.
        df.limit(0).select(F.lit("")).write.mode("overwrite").text(path)
    return path


def publish_csv(df: DataFrame, path: str, archive_root: str) -> str:
    """Write CSV like `write_csv`, but replace `path` only after the write completes.

    The output is staged in a timestamped folder under `archive_root` and then swapped with the
    previous copy, which stays archived there.
    """
    spark = df.sparkSession
    archive_folder = files.join(
        archive_root, f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex}"
    )
    staging_path = write_csv(df, files.join(archive_folder, "incoming.csv"))
    if files.exists(spark, path):
        files.move(spark, path, files.join(archive_folder, "replaced.csv"))
    files.move(spark, staging_path, path)
    return path


def write_parquet(
    df: DataFrame, path: str, partition_by: list[str] | None = None
) -> str:
    """Overwrite `path` with Snappy-compressed Parquet and return the path."""
    df.write.parquet(
        path, mode="overwrite", partitionBy=partition_by, compression="snappy"
    )
    return path


def write_and_count(df: DataFrame, path: str) -> int:
    """Overwrite `path` with Parquet and return the number of rows written."""
    observation = Observation()
    write_parquet(df.observe(observation, F.count("*").alias("n_rows")), path)
    return observation.get["n_rows"]


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with Parquet and return the saved table."""
    return df.sparkSession.read.schema(df.schema).parquet(write_parquet(df, path))


def read_named(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or folder `<name>.parquet` in `folder`."""
    path = files.join(folder, f"{name}.parquet")
    if not files.exists(spark, path):
        raise FileNotFoundError(f"No table '{name}' in {folder}.")
    return spark.read.parquet(path)


def find_table(spark: SparkSession, folder: str, name: str, stage: str) -> str:
    """Return the path of `<name>.parquet` in `folder`, falling back to `<name>.csv`.

    Uncommitted writes are ignored. `stage` names the upstream stage that produces the table.
    """
    for extension in ("parquet", "csv"):
        path = files.join(folder, f"{name}.{extension}")
        if files.table_exists(spark, path):
            return path
    raise MissingInputError(name, folder, stage)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table based on its extension: Parquet with its stored types, CSV as strings."""
    return read_csv(spark, path) if path.endswith(".csv") else spark.read.parquet(path)
