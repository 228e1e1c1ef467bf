"""File utilities for any storage that Spark supports: HDFS, object stores or local disks."""

from collections.abc import Callable

from pyspark.sql import SparkSession

from riskloom.errors import MissingInputError

_made_in_this_run: set[str] = set()


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether any file or folder matches the path or glob pattern."""
    fs, hadoop_path = locate(spark, path)
    return bool(fs.globStatus(hadoop_path))


def require_path_exists(spark: SparkSession, path: str) -> None:
    """Raise ``MissingInputError`` if the path does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"input not found: {path}")


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file."""
    fs, hadoop_path = locate(spark, path)
    return fs.isFile(hadoop_path)


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the base name of every path that matches the glob pattern."""
    fs, hadoop_path = locate(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()]


def find_first_data_file(spark: SparkSession, path: str) -> str | None:
    """Find one file at or under the path that Spark would read, without a full listing."""
    fs, hadoop_path = locate(spark, path)

    def search(status) -> str | None:
        if status.isFile():
            return status.getPath().toString()
        children = fs.listStatusIterator(status.getPath())
        while children.hasNext():
            child = children.next()
            if not child.getPath().getName().startswith(("_", ".")) and (
                data_file := search(child)
            ):
                return data_file
        return None

    return next(filter(None, map(search, fs.globStatus(hadoop_path) or ())), None)


def create_if_absent(spark: SparkSession, path: str) -> bool:
    """Create an empty file if it does not exist, and return whether this call created it."""
    fs, hadoop_path = locate(spark, path)
    return fs.createNewFile(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. The destination must not exist."""
    fs, hadoop_path = locate(spark, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, locate(spark, new_path)[1]
    ):
        raise OSError(f"could not rename {path} to {new_path}")


def own(path: str) -> str:
    """Register a new folder as owned by this run, allowing :func:`remove_owned_folders` to delete it."""
    _made_in_this_run.add(path)
    return path


def remove_owned_folders(spark: SparkSession, is_spent: Callable[[str], bool]) -> None:
    """Delete the folders owned by this run that satisfy ``is_spent``. Nothing else is ever deleted."""
    for path in filter(is_spent, _made_in_this_run.copy()):
        fs, hadoop_path = locate(spark, path)
        fs.delete(hadoop_path, True)
        _made_in_this_run.discard(path)


def read_bytes(spark: SparkSession, path: str, limit: int | None = None) -> bytes:
    """Read a small file in full, or the first ``limit`` bytes of any file."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(
            stream.readAllBytes() if limit is None else stream.readNBytes(limit)
        )
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically, so readers never see a partial write."""
    fs, hadoop_path = locate(spark, path)
    temp_path = hadoop_path.suffix(".pending")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")
