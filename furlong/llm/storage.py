"""Task-side file I/O on shared storage, and staging of intermediate tables for large jobs."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from furlong.runtime import materialize

_STAGE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def stage(df: DataFrame) -> DataFrame:
    """Materialize `df` and clean up its upstream shuffle files, which are no longer needed."""
    conf = df.sparkSession.conf
    unset_keys = [key for key in _STAGE_SETTINGS if conf.get(key, None) is None]
    for key in unset_keys:
        conf.set(key, _STAGE_SETTINGS[key])
    try:
        return materialize(df)
    finally:
        for key in unset_keys:
            conf.unset(key)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style location to an Arrow filesystem and path."""
    if location.startswith("/"):
        return fs.LocalFileSystem(), location
    scheme, _, rest = location.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


@contextmanager
def publishing(location: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically by moving a temporary file into place.

    A retried task overwrites the earlier attempt's output. A failed attempt leaves only the
    temporary file, which Spark's readers skip because of its underscore prefix.
    """
    filesystem, path = _resolve_filesystem(location)
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)
