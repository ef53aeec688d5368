"""Read and write deduplicated WARC archives, storing duplicate payloads as revisit records.

Only headers are shuffled by payload digest, and they are first aggregated to one original per
digest, so even a page that makes up a third of the crawl does not cause task skew.
"""

import gzip
import io
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quotemill.llm.arrays import BATCH_BYTES, rebatch_by_bytes
from quotemill.llm.cluster import (
    require_empty_dir,
    skew_join,
    open_file,
    publish_file,
    settle,
    ship_package,
)
from quotemill.llm.rows import pack_with_unique_key, unpack_rows
from quotemill.llm.warc_format import (
    BLANK_LINE,
    IDENTICAL_PAYLOAD,
    sha1_base32,
    pack_record,
    parse_records,
    split_http,
)

PAGE_ID_HEADER = "Quotemill-Page-ID"

_HTML_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_HEADER_FIELDS = {
    "file": pa.string(),
    "record_id": pa.string(),
    "record_type": pa.string(),
    "page_id": pa.int64(),
    "url": pa.string(),
    "date": pa.string(),
    "refers_to": pa.string(),
    "payload_digest": pa.string(),
    "payload_bytes": pa.int64(),
}
_CONTENT_FIELDS = {"http_head": pa.binary(), "payload": pa.binary()}


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    min_bytes: int = 0,
    keep_last: bool = False,
    level: int = 4,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    date_col: str | None = None,
    http_head_col: str | None = None,
) -> None:
    """Write one WARC record per row to ``part-<number>.warc.gz`` files in ``output_dir``.

    The directory must be on shared storage and either new or empty. ``manifest.parquet`` lists the
    files and is written last, so its presence marks the output as complete.

    Payloads of at least ``min_bytes`` are deduplicated: the row with the smallest id (the largest
    with ``keep_last``) becomes a response, and the rest become revisits that reference its record
    id, URL and date. Record ids, digests and lengths are always regenerated. Dates (ISO 8601
    strings) and HTTP headers are read from their columns, defaulting to the current time and the
    headers of a UTF-8 HTML page.

    Null payloads are written as empty, and payloads are never truncated. A null URL becomes
    ``about:blank``; spaces, control characters and non-ASCII characters are percent-encoded. Rows
    with null or duplicate ids each get a record; null ids sort first and ties are broken by input
    order. Other columns are ignored. Empty input produces no archives.
    """
    ship_package(pages.sparkSession)
    output_dir = require_empty_dir(pages.sparkSession, output_dir)
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    row = F.col("row")
    captures = pack_with_unique_key(pages, id_col).select(
        "key",
        row[id_col].cast("bigint").alias("page_id"),
        F.coalesce(row[url_col], F.lit("about:blank")).alias("url"),
        F.coalesce(row[date_col] if date_col else F.lit(None), F.lit(now)).alias(
            "date"
        ),
        (row[http_head_col] if http_head_col else F.lit(None))
        .cast("binary")
        .alias("http_head"),
        F.coalesce(row[payload_col].cast("binary"), F.lit(b"")).alias("payload"),
    )
    builder = _RecordBuilder(uuid.uuid4(), now, level)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        filename = f"part-{TaskContext.get().partitionId():07d}.warc.gz"
        counts = {"responses": 0, "revisits": 0}
        with publish_file(output_dir, filename) as stream:
            stream.write(builder.info(filename))
            for batch in rebatch_by_bytes(chain([first_batch], batches), "payload"):
                for capture in batch.to_pylist():
                    stream.write(builder.capture(**capture))
                    counts["revisits" if capture["original"] else "responses"] += 1
        yield pa.RecordBatch.from_pylist([{"file": filename, **counts}])

    joined = captures.join(
        settle(_find_revisits(captures, min_bytes, keep_last)), "key", "left"
    )
    manifest = joined.mapInArrow(
        write_partition, "file string, responses bigint, revisits bigint"
    )
    manifest.write.parquet(f"{output_dir}/manifest.parquet")


def read_archives(
    spark: SparkSession, path: str, *, contents: bool = True
) -> DataFrame:
    """Read response and revisit records from the ``.warc`` and ``.warc.gz`` files at ``path``.

    Files are streamed, so they can be any size. A corrupt file raises an error with its path.
    A response's digest and size are computed from its payload. A revisit keeps its declared digest
    and has no size or payload until `resolve_revisits` is applied. The ``http_head`` and
    ``payload`` columns are included only if ``contents`` is true.
    """
    ship_package(spark)
    schema = pa.schema(_HEADER_FIELDS | _CONTENT_FIELDS if contents else _HEADER_FIELDS)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            try:
                yield from _to_record_batches(_read_file(file), schema)
            except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
                raise ValueError(f"{file} is damaged: {error}") from error

    files = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.{warc,warc.gz}"
    )
    return files.select("path").mapInArrow(read_partition, from_arrow_schema(schema))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit in the output of `read_archives` to a response on payload digest.

    The revisit gets the response's ``payload_bytes``, its ``payload`` if that column exists, and an
    ``original`` struct with its page id, record id and file. If several responses match, the one
    with the smallest page id is used. ``original`` is null for responses and unmatched revisits.
    """
    records = settle(records)
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    is_response = F.col("record_type") == "response"
    originals = (
        records.where(is_response)
        .groupBy("payload_digest")
        .agg(
            F.min(F.struct("page_id", "record_id", "file")).alias("original"),
            *(F.first(name).alias(name) for name in payload_cols),
        )
    )
    revisits = records.where(~is_response).select(
        "payload_digest", F.struct("*").alias("row")
    )
    resolved = skew_join(revisits, originals, "payload_digest", "left")
    responses = records.where(is_response).drop("original")
    resolved = unpack_rows(resolved, *payload_cols, "original")
    return responses.unionByName(resolved, allowMissingColumns=True)


def deduplicate_archives(
    spark: SparkSession, path: str, output_dir: str, min_bytes: int = 0
) -> None:
    """Rewrite existing archives with their payloads deduplicated.

    Preserves URLs, dates and HTTP headers. Raises ``ValueError`` if a revisit cannot be resolved.
    """
    records = resolve_revisits(read_archives(spark, path))
    if (
        orphan := records.where(F.col("payload_bytes").isNull())
        .select("record_id")
        .first()
    ):
        raise ValueError(
            f"no archive at {path} has the payload of revisit {orphan.record_id}"
        )
    column_args = {
        "payload_col": "payload",
        "date_col": "date",
        "http_head_col": "http_head",
    }
    write_archives(records, output_dir, min_bytes=min_bytes, **column_args)


def _find_revisits(captures: DataFrame, min_bytes: int, keep_last: bool) -> DataFrame:
    """Return the ``key`` of each duplicate capture and the headers of its ``original``."""
    # SHA-1 collisions can be crafted, so require a second hash to match as well.
    digest = F.concat(F.sha1("payload"), F.hex(F.xxhash64("payload")))
    candidates = captures.where(F.octet_length("payload") >= min_bytes)
    header_struct = F.struct("page_id", "key", "url", "date")
    headers = settle(
        candidates.select(digest.alias("digest"), header_struct.alias("own"))
    )
    originals = headers.groupBy("digest").agg(
        (F.max("own") if keep_last else F.min("own")).alias("original"),
        F.count("*").alias("copies"),
    )
    joined = skew_join(
        headers.select("digest", "own.key"), originals.where("copies > 1"), "digest"
    )
    return joined.where("key <> original.key").select("key", "original")


class _RecordBuilder:
    """Builds the WARC records for one run. Ids derive from keys, so tasks need no coordination."""

    def __init__(self, run_id: uuid.UUID, now: str, level: int):
        self._run = run_id
        self._now = now
        self._level = level

    def info(self, filename: str) -> bytes:
        headers = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": self._record_id(filename),
            "WARC-Date": self._now,
            "WARC-Filename": filename,
            "Content-Type": "application/warc-fields",
        }
        block = b"software: quotemill\r\nformat: WARC File Format 1.1\r\n"
        return pack_record(headers, block, self._level)

    def capture(
        self,
        key: int,
        page_id: int | None,
        url: str,
        date: str,
        http_head: bytes | None,
        payload: bytes,
        original: dict | None,
    ) -> bytes:
        headers = {
            "WARC-Type": "revisit" if original else "response",
            "WARC-Record-ID": self._record_id(key),
            "WARC-Date": _percent_encode(date),
            "WARC-Target-URI": _percent_encode(url),
            "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
            "Content-Type": "application/http; msgtype=response",
            PAGE_ID_HEADER: page_id,
        }
        if original:
            headers |= {
                "WARC-Profile": IDENTICAL_PAYLOAD,
                "WARC-Refers-To": self._record_id(original["key"]),
                "WARC-Refers-To-Target-URI": _percent_encode(original["url"]),
                "WARC-Refers-To-Date": _percent_encode(original["date"]),
            }
        head = (http_head or _HTML_HEAD % len(payload)) + BLANK_LINE
        return pack_record(headers, head if original else head + payload, self._level)

    def _record_id(self, name: object) -> str:
        return f"<{uuid.uuid5(self._run, str(name)).urn}>"


def _percent_encode(value: str) -> str:
    return quote(value, string.punctuation)


def _read_file(path: str) -> Iterator[dict]:
    with open_file(path) as raw:
        stream = io.BufferedReader(raw, BATCH_BYTES)
        for headers, block in parse_records(
            gzip.open(stream) if path.endswith(".gz") else stream
        ):
            record_type, page_id = headers.get("warc-type"), headers.get(
                PAGE_ID_HEADER.lower()
            )
            if record_type not in ("response", "revisit"):
                continue
            http_head, payload = split_http(headers, block)
            record = {
                "file": path,
                "record_id": headers.get("warc-record-id"),
                "record_type": record_type,
                "page_id": int(page_id) if page_id else None,
                "url": headers.get("warc-target-uri"),
                "date": headers.get("warc-date"),
                "refers_to": headers.get("warc-refers-to"),
                "payload_digest": headers.get("warc-payload-digest", "")
                .rpartition(":")[2]
                .upper(),
                "http_head": http_head,
            }
            if record_type == "response":
                record["payload_digest"] = sha1_base32(payload)
                record["payload_bytes"], record["payload"] = len(payload), payload
            yield record


def _to_record_batches(
    records: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, size = [], 0
    for record in records:
        batch.append(record)
        size += record.get("payload_bytes", 0) + len(record["file"])
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, size = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)
