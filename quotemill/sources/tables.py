"""Input table readers. Each table is a Parquet file or directory ``<data_dir>/<name>.parquet``."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from quotemill.session import setting
from quotemill.storage import is_file

# By default Spark ignores files more than a week older than the latest file it has seen.
MAX_FILE_AGE = "36500d"

SPLIT_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
# Bars compress to about 16 bytes each, so a split holds roughly one million bars.
SMALL_SPLIT_BYTES = 16 * 2**20

PRICE_DATA_TYPE = (
    "struct<open:string,high:string,low:string,close:string,volume:string>"
)

SCHEMAS = {
    "landed_bars": (
        "poll_id bigint, pos int, poller_id bigint, landed_at timestamp_ntz, symbol string, "
        f"bar_time string, price_data {PRICE_DATA_TYPE}"
    ),
    "poll_files": (
        "poll_id bigint, poller_id bigint, file_name string, landed_at timestamp_ntz, "
        "file_text string"
    ),
    "quote_responses": (
        "response_id bigint, poll_id bigint, poller_id bigint, symbol string, "
        "fetched_at timestamp_ntz, body string"
    ),
    "watchlists": "poller_id bigint, list_pos int, symbol string",
    "events": "event_id bigint, ts timestamp_ntz, event_type string, value double, props string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since Spark can stream from a glob but not a file."""
    parent, separator, name = path.rpartition("/")
    return f"{parent}{separator}{{{name}}}" if is_file(spark, path) else path


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream. Each micro-batch includes all files added since the last one."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", MAX_FILE_AGE)
    return reader.parquet(
        to_stream_path(spark, table_path(data_dir, name)), recursiveFileLookup=True
    )


def repartition_small_input(df: DataFrame, key: str) -> DataFrame:
    """Repartition an input with few partitions so that parsing uses all cores.

    Large inputs already have enough partitions and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily use file and shuffle partitions small enough for a task to sort in memory.

    Partition sizes already configured by the cluster or the caller take precedence.
    """
    with ExitStack() as stack:
        for key in SPLIT_SETTINGS:
            stack.enter_context(
                setting(spark, key, spark.conf.get(key, None) or SMALL_SPLIT_BYTES)
            )
        yield


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all bars from historical polls, with their raw string values."""
    return read_table(spark, data_dir, "landed_bars")


def read_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recently landed poll files, one row per file."""
    return repartition_small_input(read_table(spark, data_dir, "poll_files"), "poll_id")


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw quote service responses, one row per request."""
    return repartition_small_input(
        read_table(spark, data_dir, "quote_responses"), "response_id"
    )


def read_watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct (``poller_id``, ``symbol``) pairs from the watchlists."""
    return (
        read_table(spark, data_dir, "watchlists")
        .select("poller_id", "symbol")
        .distinct()
    )
