"""Poll landing directory with support for writes, batch reads and streaming reads."""

import uuid
import warnings
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from quotemill.functions.clock import folder_stamp, from_instant, timestamp_ntz_lit
from quotemill.operators.joins import salted_join
from quotemill.sources.tables import MAX_FILE_AGE, SCHEMAS, table_path, to_stream_path
from quotemill.storage import appearing_at_once, cached, exists, materialize, glob_paths

BYTES_PER_BATCH = 256 * 2**30
# Poll index within each text delivery. The leading underscore hides it from the text reader.
INDEX_PATH = "_index/polls"
# By default Spark treats a JSON record containing a string over 20 MB as malformed.
MAX_TEXT_LENGTH = 2**31 - 1
# By default Spark writes JSON timestamps with only millisecond precision.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

Reader = DataFrameReader | DataStreamReader


@dataclass(frozen=True)
class PollFolder:
    """A directory of polls in one of three layouts, all read with the ``poll_files`` schema.

    * ``files``: text files with one raw poll per non-empty line. Arrival time is the file's
      modification time, unless a partition such as ``arrived=2024-03-12_13-45`` gives the minute.
      A ``poller_id=`` partition identifies the poller. Lines have no ids, so hashes are used.
    * ``json``: one line per poll, with its ids, arrival time and text; many polls per file.
    * ``parquet``: the same rows in Parquet.

    Micro-batches are limited by ``files_per_batch`` if set, otherwise by ``bytes_per_batch``.
    Polls that landed before ``since`` or after ``until`` are filtered out. Text files are written
    with the ``compression`` codec; on read, the codec is inferred from the file extension.
    """

    path: str
    layout: Literal["files", "json", "parquet"] = "files"
    files_per_batch: int | None = None
    bytes_per_batch: int | None = BYTES_PER_BATCH
    since: datetime | None = None
    until: datetime | None = None
    compression: str = "none"

    @classmethod
    def of_table(cls, data_dir: str) -> "PollFolder":
        """Create a source that reads the ``poll_files`` table in place."""
        return cls(table_path(data_dir, "poll_files"), "parquet")

    def in_landing_order(self) -> "PollFolder":
        """Return this source configured to produce micro-batches in arrival order.

        Text files are already processed oldest first. JSON and Parquet files hold many polls and
        overlap in time, so all pending files must go into a single micro-batch.
        """
        if self.layout == "files":
            return self
        if self.files_per_batch or self.bytes_per_batch not in (None, BYTES_PER_BATCH):
            message = f"the batch limit for {self.path} is lifted, to keep polls in landing order"
            warnings.warn(message, stacklevel=2)
        return replace(self, files_per_batch=None, bytes_per_batch=None)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark.read, self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        elif self.bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.bytes_per_batch)
        return self._load(reader, to_stream_path(spark, self.path))

    def land(self, polls: DataFrame) -> None:
        """Append polls. Files are committed by rename, so readers never see a partial file."""
        if self.layout == "files":
            self.deliver(polls, f"run-{uuid.uuid4().hex}")
        else:
            writer = polls.write.format(self.layout).option(
                "timestampNTZFormat", TIMESTAMP_FORMAT
            )
            writer.mode("append").save(self.path)

    def deliver(self, polls: DataFrame, name: str) -> None:
        """Atomically write polls as text lines, unless a delivery with this name already exists.

        Lines are partitioned by arrival minute, with a few files each. The remaining columns of
        ``polls``, including ids and exact timestamps, are written to a sidecar index.
        """
        spark = polls.sparkSession
        if self.has_delivery(spark, name):
            return
        arrival_minute = F.substring(folder_stamp(F.col("landed_at")), 1, 16).alias(
            "arrived"
        )
        with cached(polls), appearing_at_once(
            spark, f"{self.path}/delivery={name}"
        ) as staging_dir:
            lines = polls.select(arrival_minute, "file_text").hint(
                "rebalance", "arrived"
            )
            lines.write.partitionBy("arrived").text(
                staging_dir, compression=self.compression
            )
            _with_digest(polls).drop("file_text").write.parquet(
                f"{staging_dir}/{INDEX_PATH}"
            )

    def has_delivery(self, spark: SparkSession, name: str) -> bool:
        return exists(spark, f"{self.path}/delivery={name}")

    def landed(self, spark: SparkSession) -> DataFrame:
        """Read the landed polls back with their original ids and timestamps."""
        index_glob = f"{self.path}/delivery=*/{INDEX_PATH}"
        if not glob_paths(spark, index_glob):
            return self.read(spark)
        lines = _with_digest(self.read(spark).select("file_text")).dropDuplicates(
            ["digest"]
        )
        # The lines are already partitioned by digest, so the join shuffles only the index.
        return salted_join(spark.read.parquet(index_glob), lines, "digest").drop(
            "digest"
        )

    def land_new(self, polls: DataFrame) -> None:
        """Append only polls not already present, so a streaming reader sees each one once."""
        self.land(self.not_landed(polls))

    def not_landed(self, polls: DataFrame) -> DataFrame:
        spark = polls.sparkSession
        if not exists(spark, self.path):
            return polls
        return materialize(polls.join(self.landed(spark), "poll_id", "left_anti"))

    def _load(self, reader: Reader, source_path: str) -> DataFrame:
        load = self._load_bare if self.layout == "files" else self._load_packed
        polls = load(reader.option("recursiveFileLookup", True), source_path)
        if self.since:
            polls = polls.filter(F.col("landed_at") >= timestamp_ntz_lit(self.since))
        return (
            polls.filter(F.col("landed_at") <= timestamp_ntz_lit(self.until))
            if self.until
            else polls
        )

    def _load_packed(self, reader: Reader, source_path: str) -> DataFrame:
        reader = reader.format(self.layout).schema(SCHEMAS["poll_files"])
        polls = reader.load(source_path, maxStringLen=MAX_TEXT_LENGTH)
        if self.layout == "parquet":
            return polls
        # Records that don't match the schema have no timestamp. Fall back to the file's
        # modification time so they are still reported as malformed.
        modified_at = from_instant(F.col("_metadata.file_modification_time"))
        return polls.withColumn("landed_at", F.coalesce("landed_at", modified_at))

    def _load_bare(self, reader: Reader, source_path: str) -> DataFrame:
        path = F.col("_metadata.file_path")
        modified_at = F.col("_metadata.file_modification_time")
        poller_id = F.regexp_extract(path, "/poller_id=(-?[0-9]+)/", 1).try_cast(
            "bigint"
        )
        arrival_str = F.regexp_extract(path, "/arrived=([-_0-9]{16})/", 1)
        arrival_minute = F.regexp_replace(arrival_str, "_(..)-", " $1:").try_cast(
            "timestamp_ntz"
        )
        return (
            reader.text(source_path)
            .filter("value <> ''")
            .select(
                F.xxhash64(path, "value").alias("poll_id"),
                F.coalesce(poller_id, F.lit(0)).alias("poller_id"),
                F.col("_metadata.file_name").alias("file_name"),
                F.coalesce(arrival_minute, from_instant(modified_at)).alias(
                    "landed_at"
                ),
                F.col("value").alias("file_text"),
            )
        )


def _with_digest(polls: DataFrame) -> DataFrame:
    return polls.withColumn("digest", F.unhex(F.sha2("file_text", 256)))
