"""A versioned merge-on-read table that supports upserts and deletes on plain Parquet folders.

A version consists of a base, bucketed by key, and subsequent deltas. Reads and lookups join the
deltas to the base's buckets, so the base is never shuffled. A commit writes only its changed rows,
and the base is rewritten only once the deltas exceed a fraction of its size.

A version is committed atomically by writing a manifest that lists its folders, so a failure at any
point leaves the previous version readable. Committed folders are never modified or deleted.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stormledger.operators.columns import conform_to_schema
from stormledger.operators.joins import filter_by_keys
from stormledger.operators.rows import keep_last
from stormledger.settings import get_shuffle_partitions
from stormledger.sources import files
from stormledger.sources.bucketed import read_bucketed, write_bucketed
from stormledger.sources.scratch import Measured, measure
from stormledger.sources.tables import write_and_count
from stormledger.sources.versions import VersionStore

_VERSION = "_version"
_DELETED = "_deleted"
_MANIFEST_FILE = "_contents.json"

# Two or more deltas are compacted into the base once they exceed this fraction of its row count.
_COMPACTION_THRESHOLD = 0.25

# Compact small tables into fewer buckets, since each bucket adds a task to every read.
_MIN_BUCKET_ROWS = 100_000


class _Manifest(NamedTuple):
    """Metadata for a version. `parts` holds (folder, row count) for the base, then each delta."""

    schema: dict
    n_buckets: int
    parts: list[tuple[str, int]]


class KeyedTable:
    """A table with one row per `key`. Key columns must be non-null. Supports one writer at a time.

    Base files are sorted by `sort_by`, so filters on those columns skip most Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._sort_by = list(sort_by or key)
        self._versions = VersionStore(
            spark, files.join(path, "changes"), marker=_MANIFEST_FILE
        )

    def version(self, before: int | None = None) -> int | None:
        """Return the latest committed version (below `before`, if given), or None."""
        return self._versions.latest(before)

    def has_version(self, version: int) -> bool:
        """Return whether `version` has been committed."""
        return self._versions.has(version)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version`, which defaults to the latest."""
        return _drop_tombstones(self._current(self._contents(version)))

    def rows_for(self, lookup_keys: Measured, version: int | None = None) -> DataFrame:
        """Return the rows matching `lookup_keys` as of `version`. Small key sets prune buckets."""
        return _drop_tombstones(self._current(self._contents(version), lookup_keys))

    def changes(self, after: int, through: int) -> DataFrame:
        """Return all rows upserted between versions `after` (exclusive) and `through` (inclusive)."""
        folders = self._versions.folders(range(after + 1, through + 1))
        return _drop_tombstones(self._scan(self._contents(through), folders))

    def differences(self, version: int, since: int | None = None) -> DataFrame:
        """Return the diff from `since` to `version`: `sign` is 1 for added rows, -1 for removed.

        `since` defaults to the previous committed version.
        """
        since = self.version(before=version) if since is None else since
        if since is None:
            return self.read(version).withColumn("sign", F.lit(1))
        folders = self._versions.folders(range(since + 1, version + 1))
        changes_df = self._latest(self._contents(version), folders)
        replaced_df = self.rows_for(measure(changes_df.select(*self.key)), since)
        return (
            _drop_tombstones(changes_df)
            .withColumn("sign", F.lit(1))
            .unionByName(
                replaced_df.withColumn("sign", F.lit(-1)), allowMissingColumns=True
            )
        )

    def commit(
        self, df: DataFrame, version: int | None = None, delete_if: Column | None = None
    ) -> int:
        """Upsert `df`, which must have one row per key, deleting keys where `delete_if` is true.

        New columns are added to the schema and are null in all other rows. Commits are idempotent:
        a version that is already committed is left unchanged.
        """
        previous_version = self.version(before=version)
        if version is None:
            version = 0 if previous_version is None else previous_version + 1
        if self.has_version(version):
            return version

        is_deleted = (
            F.lit(False) if delete_if is None else F.coalesce(delete_if, F.lit(False))
        )
        changes_df = df.withColumns(
            {_VERSION: F.expr(f"{version:d}L"), _DELETED: is_deleted}
        )
        folder, compacted_folder = (
            f"{prefix}/{VersionStore.name(version)}" for prefix in ("changes", "merged")
        )
        if previous_version is None:
            manifest = self._write_base(
                changes_df, folder, get_shuffle_partitions(self.spark)
            )
        else:
            manifest = self._compact(
                self._append(self._contents(previous_version), changes_df, folder),
                compacted_folder,
            )
        manifest_bytes = json.dumps(manifest._asdict()).encode()
        files.write_bytes(
            self.spark, files.join(self.path, folder, _MANIFEST_FILE), manifest_bytes
        )
        return version

    def _write_base(self, df: DataFrame, folder: str, n_buckets: int) -> _Manifest:
        path = files.join(self.path, folder)
        write_bucketed(
            df.where(f"NOT {_DELETED}"), path, self.key, n_buckets, self._sort_by
        )
        n_rows = self.spark.read.schema(df.schema).parquet(path).count()
        return _Manifest(df.schema.jsonValue(), n_buckets, [(folder, n_rows)])

    def _append(self, manifest: _Manifest, df: DataFrame, folder: str) -> _Manifest:
        existing_dtypes = {
            f.name: f.dataType.simpleString()
            for f in StructType.fromJson(manifest.schema)
        }
        new_dtypes = {
            name: dtype for name, dtype in df.dtypes if name not in existing_dtypes
        }
        df = conform_to_schema(df, existing_dtypes | new_dtypes)
        n_rows = write_and_count(df, files.join(self.path, folder))
        parts = [*manifest.parts, (folder, n_rows)] if n_rows else manifest.parts
        return manifest._replace(schema=df.schema.jsonValue(), parts=parts)

    def _compact(self, manifest: _Manifest, folder: str) -> _Manifest:
        row_counts = [n_rows for _, n_rows in manifest.parts]
        if (
            sum(row_counts[1:]) > _COMPACTION_THRESHOLD * row_counts[0]
            and len(row_counts) > 2
        ):
            n_buckets = min(
                sum(row_counts) // _MIN_BUCKET_ROWS + 1,
                get_shuffle_partitions(self.spark),
            )
            return self._write_base(self._current(manifest), folder, n_buckets)
        return manifest

    def _current(
        self, manifest: _Manifest, lookup_keys: Measured | None = None
    ) -> DataFrame:
        def apply_key_filter(df: DataFrame) -> DataFrame:
            return (
                filter_by_keys(df, lookup_keys, self.key, is_unique=True)
                if lookup_keys
                else df
            )

        base_folder, *delta_folders = self._folders(manifest)
        schema = StructType.fromJson(manifest.schema)
        base_df = apply_key_filter(
            read_bucketed(self.spark, base_folder, schema, self.key, manifest.n_buckets)
        )
        if not delta_folders:
            return base_df
        changes_df = apply_key_filter(self._latest(manifest, delta_folders))
        return changes_df.unionByName(
            base_df.join(changes_df.select(*self.key), self.key, "anti")
        )

    def _contents(self, version: int | None) -> _Manifest:
        version = self.version() if version is None else version
        if version is None or not self.has_version(version):
            raise FileNotFoundError(
                f"No such version has been committed at {self.path}."
            )
        manifest_path = files.join(self._versions.folder(version), _MANIFEST_FILE)
        return _Manifest(**json.loads(files.read_bytes(self.spark, manifest_path)))

    def _folders(self, manifest: _Manifest) -> list[str]:
        return [files.join(self.path, folder) for folder, _ in manifest.parts]

    def _latest(self, manifest: _Manifest, folders: Sequence[str]) -> DataFrame:
        df = self._scan(manifest, folders)
        return keep_last(df, self.key, [_VERSION]) if len(folders) > 1 else df

    def _scan(self, manifest: _Manifest, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(manifest.schema)).parquet(
            *folders
        )


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.where(f"NOT {_DELETED}").drop(_VERSION, _DELETED)
