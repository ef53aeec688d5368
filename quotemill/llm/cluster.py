"""Cluster utilities for the operators: code distribution to workers and durable file storage."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

import quotemill
from quotemill.operators.joins import salted_join
from quotemill.operators.sizes import rows_per_task, shuffle_tasks
from quotemill.session import setting
from quotemill.storage import (
    make_folder,
    materialize,
    list_folder,
    qualify_path,
    write_shared_file,
)

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Hadoop URI schemes mapped to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_contexts_with_package = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the Python workers, whether or not it is installed there."""
    context = spark.sparkContext
    package = Path(quotemill.__file__).parent
    # If the package is not a directory, it was already shipped as an archive via --py-files.
    if context in _contexts_with_package or not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package.rglob("*.py"):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    context.addPyFile(
        write_shared_file(spark, f"{package.name}-workers.zip", buffer.getvalue())
    )
    _contexts_with_package.add(context)


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared work directory and clean up its upstream shuffle files."""
    with setting(df.sparkSession, SHUFFLE_CLEANUP_SETTING, True):
        return materialize(df)


def skew_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be skewed on ``join_key``, with ``lookup_df``.

    Keys with more than one task's share of the rows are salted. The lookup table is materialized
    first, so that Spark knows its size and can broadcast it when small instead of shuffling ``df``.
    """
    spark = df.sparkSession
    skew_threshold = min(df.count() // shuffle_tasks(spark) + 1, rows_per_task(spark))
    return salted_join(df, settle(lookup_df), join_key, how, lane_rows=skew_threshold)


def require_empty_dir(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` if needed and return its full URI. Raise if it is not empty."""
    if list_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    make_folder(spark, folder)
    return qualify_path(spark, folder)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reading from within a task."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def publish_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file from within a task and rename it once complete.

    A failed task leaves at most a hidden temporary file, and a retry overwrites its own output.
    """
    filesystem, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, separator, rest = uri.partition(":/")
    if not separator:
        return fs.LocalFileSystem(), uri
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}:/{quote(rest, '/:@')}"
    )
