"""Write binary files and read byte ranges from within Spark tasks.

Spark's built-in data sources support neither, so tasks access storage through PyArrow. The storage
must be accessible to every executor: HDFS, an object store or a shared mount.
"""

import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from riskloom.storage.filesystem import locate


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI that resolves to the same location in a task as it does in Spark."""
    fs, hadoop_path = locate(spark, path)
    return as_uri(fs.makeQualified(hadoop_path).toString())


def as_uri(path: str) -> str:
    """Percent-encode a fully qualified Spark path for PyArrow."""
    return quote(path, safe="/:@")


def get_read_parallelism(spark: SparkSession) -> int:
    """Return the task count for range reads. Spark would otherwise coalesce their tiny rows into one partition."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def unique_file_name(suffix: str) -> str:
    """Generate a file name that is unique across task attempts.

    Tasks return their file names as rows, and only files referenced by a committed result are used.
    A lost executor can therefore leave an orphaned file, but a corrupt file is never referenced.
    """
    return f"{uuid.uuid4().hex}{suffix}"


def create(directory_uri: str, name: str) -> pa.NativeFile:
    """Open a new file for writing, without inferring compression from its extension."""
    fs, path = FileSystem.from_uri(directory_uri)
    fs.create_dir(path)
    return fs.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=1024**2
    )


class RangeReader:
    """Reads byte ranges, keeping the most recently used file open."""

    def __init__(self):
        self._uri = self._file = None

    def __enter__(self) -> "RangeReader":
        return self

    def __exit__(self, *_) -> None:
        if self._file is not None:
            self._file.close()

    def read(self, uri: str, offset: int = 0, length: int | None = None) -> bytes:
        """Read exactly ``length`` bytes from ``offset``, or to the end of the file if ``length`` is None."""
        if uri != self._uri:
            self.__exit__()
            fs, path = FileSystem.from_uri(uri)
            self._uri, self._file = uri, fs.open_input_file(path)
        length = self._file.size() - offset if length is None else length
        data = self._file.read_at(length, offset)
        if len(data) < length:
            raise OSError(f"{uri} ends before byte {offset + length}")
        return data
