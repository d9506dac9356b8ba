"""File system operations that Spark's readers and writers do not provide.

These use Hadoop's `FileSystem` API, so paths can be local, on HDFS or in an object store.
"""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class TempFolder:
    """A randomly named temporary folder under `parent`. Cleanup deletes only this folder."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = join(parent, f"stormledger-{uuid.uuid4().hex}")
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._location)


def join(folder: str, *parts: str) -> str:
    """Join path components onto `folder`, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, join(folder, "_SUCCESS"))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file, or a non-empty folder with no incomplete write.

    An in-progress or killed write leaves `_temporary`; a failed write leaves no files.
    """
    if not exists(spark, path) or exists(spark, join(path, "_temporary")):
        return False
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.listStatusIterator(hadoop_path).hasNext()


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names directly under `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing to a temporary path and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)
    move(spark, temp_path, path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def move(spark: SparkSession, src_path: str, dst_path: str) -> None:
    """Move a file or folder to `dst_path`, which must not already exist."""
    (fs, src), (_, dst) = _get_fs_and_path(spark, src_path), _get_fs_and_path(
        spark, dst_path
    )
    fs.mkdirs(dst.getParent())
    if fs.exists(dst) or not fs.rename(src, dst):
        raise OSError(f"Cannot move {src_path} to {dst_path}.")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify `path` with its scheme and authority so it resolves identically on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
