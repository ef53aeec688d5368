"""Storage utilities for the shared work directory and partitioned Parquet tables."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WORK_FOLDER_SETTING = "spark.checkpoint.dir"


def get_work_folder(spark: SparkSession) -> str:
    """The folder that all machines share, as named by ``spark.checkpoint.dir``.

    Only a local session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(WORK_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {WORK_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quotemill-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, name: str, chosen: str | None = None
) -> str:
    """Return ``chosen`` without a trailing slash, or a unique work directory path if unset."""
    if chosen:
        return chosen.rstrip("/")
    return f"{get_work_folder(spark)}/{name}-{uuid.uuid4().hex}"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path for a URI, supporting any storage Spark can read."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves identically on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_shared_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Write a small file to shared storage and return its URI. It is deleted on exit."""
    folder = resolve_output_folder(spark, "shared")
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{name}")
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    fs.deleteOnExit(hadoop_path.getParent())
    return qualify_path(spark, f"{folder}/{name}")


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(entry.getPath().getName() for entry in entries)


def glob_paths(spark: SparkSession, pattern: str) -> set[str]:
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return {entry.getPath().toString() for entry in fs.globStatus(hadoop_path) or []}


@contextmanager
def appearing_at_once(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a hidden staging path, then publish it as the new ``folder`` with a single rename."""
    staging_dir = f"{folder.rpartition('/')[0]}/_drafts/{uuid.uuid4().hex}"
    yield staging_dir
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_hadoop_path(spark, staging_dir)[1], hadoop_path
    ):
        raise OSError(f"{staging_dir} could not be published as {folder}")


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema)
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(1).select(*columns).limit(0)


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows`` by writing a temporary table that survives executor loss.

    The table is stored at a unique path in the work directory and deleted on application exit.
    """
    return _write_temp_table(
        rows, resolve_output_folder(rows.sparkSession, "intermediate")
    )


class IterationCheckpoint:
    """Checkpoints loop state like `materialize`, keeping only the latest iteration on disk."""

    def __init__(self) -> None:
        self._own_folder: str | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Checkpoint the next state, invalidating the DataFrame returned by the previous call."""
        folder = resolve_output_folder(rows.sparkSession, "intermediate")
        checkpointed = _write_temp_table(rows, folder)
        previous_folder, self._own_folder = self._own_folder, folder
        if previous_folder:
            fs, hadoop_path = _resolve_hadoop_path(rows.sparkSession, previous_folder)
            fs.delete(hadoop_path, True)
        return checkpointed


def _write_temp_table(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    rows.write.parquet(path)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions within the context; lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@dataclass(frozen=True)
class Table:
    """A partitioned Parquet table with an explicit schema.

    The first partition column must have low cardinality, such as one value per day or hour.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str]
    sort_by: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the whole table, or the given top-level partitions without listing the others."""
        return self._read_folders(self._stored_paths(partitions))

    def read_scope(self, **scope: Iterable[object]) -> DataFrame:
        """Read the partitions matching the given column values, pruning all other directories."""
        files = self._in_leaves("*.parquet", **scope)
        return self._read_folders(sorted({file.rpartition("/")[0] for file in files}))

    def partitions(self) -> list[str]:
        """Return the existing top-level partition values as sorted strings."""
        prefix = f"{self.partition_by[0]}="
        names = list_folder(self.spark, self.path)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the existing top-level partitions that ``rows`` belong to."""
        existing = self.partitions()
        return (
            _collect_distinct_values(
                rows.filter(self._top().isin(existing)), self._top()
            )
            if existing
            else []
        )

    def append(self, rows: DataFrame) -> None:
        self._writer(rows).mode("append").parquet(self.path)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Idempotently overwrite only the partitions present in ``rows``."""
        writer = self._writer(rows).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)

    def rebuild(self, rows: DataFrame, **scope: Iterable[object]) -> None:
        """Overwrite the whole table, or the partitions matching ``scope``, with ``rows``.

        A partition in scope that receives no rows is soft-deleted with a ``_retired`` marker,
        which hides it from `read` until it is written again.
        """
        previous_files = self._in_leaves("*.parquet", **scope)
        self.replace_partitions(rows)
        stale_files = previous_files & self._in_leaves("*.parquet", **scope)
        for folder in {file.rpartition("/")[0] for file in stale_files}:
            self.mark("shrunk")
            make_folder(self.spark, f"{folder}/_retired")

    def append_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to a table partitioned by ``batch_id``; a replay overwrites it."""
        self.replace_partitions(
            rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )

    def seed(self, rows: DataFrame | Callable[[], DataFrame]) -> None:
        """Recover pending upserts, then write the initial rows unless already seeded.

        Pass a callable if even building the DataFrame is expensive.
        """
        self._finish_upserts()
        if not self.is_marked("seeded"):
            self.replace_partitions(rows() if callable(rows) else rows)
            self.mark("seeded")

    def mark(self, marker: str) -> None:
        """Create a marker for later runs. Markers are hidden from table readers."""
        make_folder(self.spark, f"{self.path}/_{marker}")

    def is_marked(self, marker: str) -> bool:
        return exists(self.spark, f"{self.path}/_{marker}")

    def upsert(
        self,
        updates: DataFrame,
        keys: Sequence[str],
        listed_in: DataFrame | None = None,
    ) -> None:
        """Insert or replace rows by ``keys``, which must determine the partition.

        Only the affected leaf partitions are rewritten. A crash during the overwrite can lose a
        partition, so the merged rows are staged first to let the next run recover.

        ``listed_in`` is a cheap DataFrame with the keys and partition columns of exactly these
        updates. When provided, ``updates`` is evaluated only once and needs no caching.
        """
        self._finish_upserts()
        rows = updates.select(*self.columns)
        with (
            cached(rows) if listed_in is None else nullcontext(listed_in)
        ) as update_keys:
            affected_partitions = self.partitions_of(update_keys)
            if not affected_partitions:
                self.replace_partitions(rows)
                return
            staging_dir = f"{self.path}/_staged/{uuid.uuid4().hex}"
            leaf_partitions = _collect_distinct_values(
                update_keys.filter(self._top().isin(affected_partitions)), self._leaf()
            )
            existing = self.read(affected_partitions).filter(
                self._leaf().isin(leaf_partitions)
            )
            unchanged = existing.join(update_keys, list(keys), "left_anti")
            unchanged.unionByName(rows).write.parquet(f"{staging_dir}/rows")
        make_folder(self.spark, f"{staging_dir}/ready")
        self._finish_upserts()
        # Delete the marker first so partially deleted staging data is never treated as ready.
        for cleanup_path in (f"{staging_dir}/ready", staging_dir):
            fs, hadoop_path = _resolve_hadoop_path(self.spark, cleanup_path)
            fs.delete(hadoop_path, True)

    def _finish_upserts(self) -> None:
        for name in list_folder(self.spark, f"{self.path}/_staged"):
            staging_dir = f"{self.path}/_staged/{name}"
            if list_folder(self.spark, staging_dir) == ["ready", "rows"]:
                rows = self.spark.read.schema(self.schema).parquet(
                    f"{staging_dir}/rows"
                )
                self.replace_partitions(rows)
                make_folder(self.spark, f"{staging_dir}/applied")

    def _read_folders(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        rows = reader.parquet(*paths).select(*self.columns)
        if not self.is_marked("shrunk"):
            return rows
        deleted_partitions = [
            self._leaf_of(marker) for marker in self._in_leaves("_retired")
        ]
        return rows.filter(~self._leaf().isin(deleted_partitions))

    def _stored_paths(self, partitions: Iterable[object] | None) -> list[str]:
        if partitions is None:
            return [self.path] if exists(self.spark, self.path) else []
        selected_partitions = sorted(
            set(map(str, partitions)).intersection(self.partitions())
        )
        return [
            f"{self.path}/{self.partition_by[0]}={value}"
            for value in selected_partitions
        ]

    def _top(self) -> Column:
        return F.col(self.partition_by[0]).cast("string")

    def _leaf(self) -> Column:
        """Return a row's leaf partition as slash-separated partition values."""
        return F.concat_ws("/", *self.partition_by)

    def _leaf_of(self, file: str) -> str:
        folders = file.split("/")[-1 - len(self.partition_by) : -1]
        return "/".join(folder.partition("=")[2] for folder in folders)

    def _in_leaves(self, pattern: str, **scope: Iterable[object]) -> set[str]:
        globs = {
            name: "{" + ",".join(map(str, values)) + "}"
            for name, values in scope.items()
        }
        folders = [f"{name}={globs.get(name, '*')}" for name in self.partition_by]
        return glob_paths(self.spark, "/".join([self.path, *folders, pattern]))

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        """Build a writer that avoids small files and splits skewed partitions across tasks."""
        return (
            rows.select(*self.columns)
            .hint("rebalance", *self.partition_by)
            .sortWithinPartitions(*self.partition_by, *self.sort_by)
            .write.partitionBy(*self.partition_by)
        )


def _collect_distinct_values(rows: DataFrame, column: Column) -> list[str]:
    return [value for (value,) in rows.select(column).distinct().collect()]
