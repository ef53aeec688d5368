"""Write a corpus as binary token files for training, and read documents back from them.

The output folder contains ``part-<number>.tokens`` files (see `token_format`), which form a single
stream of token ids when ordered by name. ``documents.parquet`` indexes each document's location.
It is written last, so its presence marks the output as complete.
"""

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotemill.llm.arrays import rebatch_by_bytes, to_list_array, sizes_to_offsets
from quotemill.llm.cluster import (
    require_empty_dir,
    open_file,
    publish_file,
    settle,
    ship_package,
)
from quotemill.llm.encoding import Encoder
from quotemill.llm.token_format import Layout, TokenReader, TokenWriter
from quotemill.operators.sizes import shuffle_tasks
from quotemill.storage import qualify_path

_LOCATION_SCHEMA = "doc_id bigint, file string, offset bigint, n_tokens bigint"
_ENCODING_BATCH_BYTES = 2 << 20
_IDS_PER_BATCH = 1 << 20


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    chunk_ids: int = Layout.chunk_ids,
    plane_bits: int = Layout.plane_bits,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize each text in full, append ``end_id``, and write in ascending document id order.

    ``tokenizer_path`` points to a `tokenizers` JSON file, which is only needed on the driver.
    ``folder`` must be new or empty, and on storage shared by all nodes. Each shuffle partition
    is written as one file.

    A null or empty text encodes to just ``end_id``. Every row is written: null ids sort first,
    and duplicate ids are ordered by text. Other columns are ignored. Empty input produces a
    folder with no token files, which reads back as an empty DataFrame.
    """
    spark = docs.sparkSession
    ship_package(spark)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    max_token_id = max(
        end_id, *Tokenizer.from_str(definition.value).get_vocab().values()
    )
    layout = Layout(chunk_ids, max_token_id.bit_length(), plane_bits)
    folder = require_empty_dir(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is None:
            return
        name = f"part-{TaskContext.get().partitionId():07d}.tokens"
        with publish_file(folder, name) as stream:
            writer = TokenWriter(stream, layout)
            for batch in rebatch_by_bytes(
                chain([first], batches), "text", _ENCODING_BATCH_BYTES
            ):
                ids, offsets = _get_encoder(definition).encode(
                    batch["text"].to_pylist()
                )
                sizes = np.diff(offsets) + 1
                starts = writer.n_ids + sizes_to_offsets(sizes)[:-1]
                writer.append(np.insert(ids, offsets[1:], end_id))
                columns = [batch["doc_id"], pa.repeat(name, len(batch)), starts, sizes]
                yield pa.record_batch(columns, ["doc_id", "file", "offset", "n_tokens"])
            writer.finish()

    texts = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        F.col(text_col).cast("binary").alias("text"),
    )
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    locations = settle(ordered.mapInArrow(write_partition, _LOCATION_SCHEMA))

    file_sizes = locations.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    base_offset = F.sum("size").over(Window.orderBy("file")) - F.col("size")
    index = locations.join(file_sizes.select("file", base_offset.alias("base")), "file")
    index = index.selectExpr(*locations.columns, "base + offset AS start")
    index.write.parquet(f"{folder}/documents.parquet")


def read_tokens(
    spark: SparkSession,
    folder: str,
    *,
    where: Column | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``where`` filters on the first three columns, and only the chunks of matching documents are
    read. ``ids`` is an array, or little-endian uint32 bytes if ``packed`` is true. Both ``ids``
    and ``n_tokens`` include the end-of-document token.
    """
    ship_package(spark)
    folder = qualify_path(spark, folder)
    index = spark.read.schema(f"{_LOCATION_SCHEMA}, start bigint").parquet(
        f"{folder}/documents.parquet"
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        locations = chain.from_iterable(batch.to_pylist() for batch in batches)
        for name, file_locs in groupby(locations, itemgetter("file")):
            with open_file(f"{folder}/{name}") as stream:
                reader = TokenReader(stream)
                for _, batch_locs in groupby(
                    file_locs, lambda loc: loc["offset"] // _IDS_PER_BATCH
                ):
                    yield _read_documents(reader, list(batch_locs), packed)

    filtered = index if where is None else index.filter(where)
    ordered = filtered.repartitionByRange(
        shuffle_tasks(spark), "start"
    ).sortWithinPartitions("start")
    ids_type = "binary" if packed else "array<int>"
    return ordered.mapInArrow(
        read_partition, f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: Broadcast) -> Encoder:
    """Return one encoder per worker and job, so its cache is reused across tasks."""
    return Encoder(definition.value)


def _read_documents(
    reader: TokenReader, locations: list[dict], packed: bool
) -> pa.RecordBatch:
    ids = [reader.read(loc["offset"], loc["n_tokens"]) for loc in locations]
    columns = {
        name: pa.array([loc[name] for loc in locations], pa.int64())
        for name in ("doc_id", "start", "n_tokens")
    }
    if packed:
        columns["ids"] = pa.array(
            [doc_tokens.tobytes() for doc_tokens in ids], pa.binary()
        )
    else:
        offsets = sizes_to_offsets(columns["n_tokens"])
        columns["ids"] = to_list_array(np.concatenate(ids).astype(np.int32), offsets)
    return pa.record_batch(columns)
