"""Utilities for running NumPy and Arrow code on bounded-size batches inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stormledger.sources import files
from stormledger.sources.scratch import new_application_path

Batches = Iterable[pa.RecordBatch]
ColumnArrays = Sequence[pa.Array | np.ndarray | list]

# Approximate amount of text a task processes at a time. A longer text is never split.
SLICE_BYTES = 2 << 20

_shipped_app_ids: set[str] = set()


def map_batches(
    df: DataFrame,
    function: Callable[[Batches], Iterable[ColumnArrays]],
    schema: str | StructType,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields plain lists of columns in `schema` order."""
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in function(batch for batch in batches if batch.num_rows):
            yield from pa.table(list(columns), schema=arrow_schema).to_batches()
        # The worker is reused across tasks and would otherwise retain the memory Arrow has freed.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    df: DataFrame, function: Callable[[pa.Array], ColumnArrays], schema: str
) -> DataFrame:
    """Replace the non-null `text` column with the columns that `function` computes from it."""
    passthrough_schema = df.drop("text").schema

    def process_partition(batches: Batches) -> Iterator[ColumnArrays]:
        for batch in slice_text_batches(batches):
            yield [
                *(batch[name] for name in passthrough_schema.names),
                *function(batch["text"]),
            ]

    return map_batches(
        df,
        process_partition,
        StructType([*passthrough_schema, *StructType.fromDDL(schema)]),
    )


def slice_text_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split batches into slices containing about `SLICE_BYTES` of `text` each."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        for start, stop in find_group_bounds(end_offsets // SLICE_BYTES):
            yield batch.slice(start, stop - start)


def rebatch_by_key(
    batches: Batches, keys: Sequence[str], min_rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by integer `keys` so that no group spans two batches."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= min_rows:
            combined = pa.concat_batches(pending)
            last_group_start, _ = find_group_bounds(
                *(combined[key].to_numpy() for key in keys)
            )[-1]
            if last_group_start:
                yield combined.slice(0, last_group_start)
            pending = [combined.slice(last_group_start)]
    if pending:
        yield pa.concat_batches(pending)


def find_group_bounds(*keys: np.ndarray) -> list[tuple[int, int]]:
    """Return the (start, stop) indices of each run of consecutive rows with equal `keys`."""
    key_changed = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    boundaries = (np.flatnonzero(key_changed) + 1).tolist()
    return list(zip([0, *boundaries], [*boundaries, len(keys[0])], strict=True))


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the raw bytes of a string or binary array and its value offsets into those bytes."""
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_matrix(values: pa.Array, dtype: type = np.uint8) -> np.ndarray:
    """View a non-empty array of equal-length binary values as a matrix with one row per value."""
    return get_bytes_and_offsets(values)[0].view(dtype).reshape(len(values), -1)


def as_binary(matrix: np.ndarray) -> pa.Array:
    """Pack each matrix row into a binary value; the inverse of `as_matrix`."""
    row_bytes = matrix.shape[1] * matrix.itemsize
    buffers = [None, pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(pa.binary(row_bytes), len(matrix), buffers).cast(
        pa.binary()
    )


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ship_library(spark: SparkSession) -> None:
    """Ship this package to executors once per application, so it need not be installed there."""
    context = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if context.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = files.qualify_path(spark, new_application_path(spark) + ".zip")
    files.write_bytes(spark, path, zip_buffer.getvalue())
    context.addPyFile(path)
    _shipped_app_ids.add(context.applicationId)
