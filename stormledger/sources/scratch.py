"""Materialized intermediate tables, and the size statistics used to choose broadcast joins.

Results that are read more than once are written to the cluster's shared checkpoint folder. Unlike
cached data, they survive executor loss, and later reads scan only the columns they need.
"""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from stormledger.functions.names import quoted
from stormledger.settings import MAX_BROADCAST_BYTES
from stormledger.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Spark's UnsafeRow format uses one slot of this size per column, plus one for the null bitmap.
_SLOT_BYTES = 8
_VARIABLE_WIDTH = (StringType, BinaryType, ArrayType, MapType, StructType)

_application_folders: dict[tuple[str, str], files.TempFolder] = {}
_scope_folder: ContextVar[files.TempFolder | None] = ContextVar(
    "scope_folder", default=None
)


@dataclass(frozen=True)
class Measured:
    """A DataFrame with upper bounds on its row count and the bytes in each variable-width column.

    Its transformations only project, filter or rename, so the bounds hold for their results.
    """

    frame: DataFrame
    n_rows: int
    content_bytes: Mapping[str, int]

    @property
    def n_bytes(self) -> int:
        """An upper bound on the table's uncompressed size."""
        columns = self.frame.columns
        fixed_bytes = self.n_rows * (len(columns) + 1) * _SLOT_BYTES
        return fixed_bytes + sum(self.content_bytes.get(name, 0) for name in columns)

    def fits_broadcast(self) -> bool:
        """Return whether the table's size bound is within the broadcast threshold."""
        return self.n_bytes <= MAX_BROADCAST_BYTES.get(self.frame.sparkSession)

    def broadcast_if_small(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint to avoid a shuffle if it is small enough."""
        return F.broadcast(self.frame) if self.fits_broadcast() else self.frame

    def select(self, *columns: str) -> "Measured":
        return replace(self, frame=self.frame.selectExpr(*map(quoted, columns)))

    def where(self, condition: Column | str) -> "Measured":
        return replace(self, frame=self.frame.where(condition))

    def renamed(self, rename_map: Mapping[str, str]) -> "Measured":
        content_bytes = {
            rename_map.get(name, name): size
            for name, size in self.content_bytes.items()
        }
        return Measured(
            self.frame.withColumnsRenamed(dict(rename_map)), self.n_rows, content_bytes
        )


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once by writing it to a `new_scratch_path`, and return the saved table."""
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path, mode="errorifexists")
    return spark.read.schema(df.schema).parquet(path)


def stage(df: DataFrame) -> Measured:
    """Materialize `df`, collecting size statistics during the write for join strategy selection."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, *_size_aggregates(df)))
    return _build_measured(materialized_df, observation.get)


def measure(df: DataFrame) -> Measured:
    """Compute size statistics for a DataFrame that is cheap to rescan, such as a saved table."""
    return _build_measured(df, df.agg(*_size_aggregates(df)).first().asDict())


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> Measured:
    """Create a measured table from driver-side values, such as column names or weights."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    content_bytes = {
        name: arrow_table[name].nbytes for name in _variable_width_names(spark_schema)
    }
    return Measured(
        spark.createDataFrame(arrow_table, spark_schema),
        arrow_table.num_rows,
        content_bytes,
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new shared storage path, deleted when the `scratch_scope` or application exits."""
    parent = _scope_folder.get() or _get_application_folder(spark)
    return files.join(parent.path, uuid.uuid4().hex)


def new_application_path(spark: SparkSession) -> str:
    """Return a new shared storage path that lasts until application exit, regardless of scope."""
    return files.join(_get_application_folder(spark).path, uuid.uuid4().hex)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables staged in this block on exit, so long-running jobs do not leak storage."""
    folder = files.TempFolder(spark, _get_application_folder(spark).path)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def leaving_only_its_result(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and delete its intermediate tables."""

    @functools.wraps(operator)
    def wrapper(df: DataFrame, /, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        path = new_scratch_path(spark)
        with scratch_scope(spark):
            result_df = operator(df, *args, **kwargs)
            result_df.write.parquet(path, mode="errorifexists")
        return spark.read.schema(result_df.schema).parquet(path)

    return wrapper


def _get_application_folder(spark: SparkSession) -> files.TempFolder:
    root = _get_shared_root(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _application_folders:
        folder = files.TempFolder(spark, root)
        folder.remove_at_exit()
        _application_folders.setdefault(cache_key, folder)
    return _application_folders[cache_key]


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return tempfile.gettempdir()


def _variable_width_names(schema: StructType) -> list[str]:
    return [
        field.name for field in schema if isinstance(field.dataType, _VARIABLE_WIDTH)
    ]


def _size_aggregates(df: DataFrame) -> list[Column]:
    byte_count_exprs = [
        F.expr(
            f"coalesce(sum(octet_length(string({quoted(name)}))), 0) AS bytes_{index}"
        )
        for index, name in enumerate(_variable_width_names(df.schema))
    ]
    return [F.expr("count(*) AS n_rows"), *byte_count_exprs]


def _build_measured(df: DataFrame, metrics: Mapping[str, int]) -> Measured:
    columns = _variable_width_names(df.schema)
    content_bytes = {
        name: metrics[f"bytes_{index}"] for index, name in enumerate(columns)
    }
    return Measured(df, metrics["n_rows"], content_bytes)
