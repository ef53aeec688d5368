"""Exact substring deduplication using suffix sorting and longest previous factors.

A corpus-wide suffix array is infeasible and unnecessary: only suffixes that share their first
``length`` bytes need to be compared. They are bucketed by an *anchor*, a substring determined by
those bytes. Adjacent suffixes usually share an anchor, so they are shuffled as a single *segment*,
and text is shuffled only for buckets with multiple distinct segments. The suffixes in each bucket
are sorted, and the previous and next smaller positions give every suffix its longest earlier
match.

Identical segments have identical suffixes, so only the first is sorted. Buckets that are still
oversized are repeatedly split using longer anchors. No suffix is dropped in the process.
"""

from collections.abc import Iterator
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from quotemill.llm.arrays import (
    BATCH_BYTES,
    rebatch_by_bytes,
    to_list_array,
    merge_spans,
    numbers,
    sizes_to_offsets,
    runs,
    remove_spans,
)
from quotemill.llm.cluster import skew_join, settle, ship_package
from quotemill.llm.rows import Blocks, texts_by_id
from quotemill.llm.suffix_order import (
    anchored_runs,
    longest_previous_factors,
    sorted_suffixes,
)

MATCH_BYTES = 400
SEGMENTS_PER_SORT = 4096

# A segment covers `n_starts` consecutive suffixes from `start`. Their anchor is at `start + lead`.
_SEGMENT_SCHEMA = (
    "doc_id bigint, start bigint, n_starts bigint, lead bigint, anchor bigint, digest bigint, "
    "text binary"
)
_MATCH_SCHEMA = "doc_id bigint, start bigint, n_starts bigint, is_later boolean"
_RESULT_SCHEMA = "doc_id bigint, kept binary, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>"
_FIRST, _LATER = 1, 2


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = MATCH_BYTES,
    *,
    keep_first: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
    segments_per_sort: int = SEGMENTS_PER_SORT,
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that also occurs at an earlier position.

    Positions are ordered by id, then offset. Duplicates within a document count, even if they
    overlap, but a match never spans a document boundary. If ``keep_first`` is false, the first
    occurrence is removed too.

    Returns one row per document with ``doc_id``, the ``kept`` bytes (binary, since removal can
    split a character), ``n_bytes``, ``n_removed`` and ``spans``, the maximal half-open ranges
    removed.

    Null texts count as zero bytes and stay null. Empty and short texts are unchanged, and long
    texts are never truncated. Rows with the same id are deduplicated to their maximum text. Rows
    with a null id are excluded from matching. Other columns are ignored, and empty input returns
    no rows.
    """
    if length < 1 or segments_per_sort < 2:
        raise ValueError("length must be at least 1, and segments_per_sort at least 2")
    ship_package(docs.sparkSession)
    blocks = Blocks.of(texts_by_id(docs, id_col, text_col), F.octet_length("text"))
    matches = reduce(
        DataFrame.unionByName, _find_matches(blocks, length, segments_per_sort)
    )
    matches = matches.filter("is_later") if keep_first else matches
    cleaned = blocks.visit(
        matches, "doc_id", partial(_remove_matches, length), _RESULT_SCHEMA
    )
    n_removed = F.col("n_bytes") - F.coalesce(F.octet_length("kept"), F.lit(0))
    return cleaned.select(
        "doc_id", "kept", "n_bytes", n_removed.alias("n_removed"), "spans"
    )


def _find_matches(blocks: Blocks, length: int, sort_size: int) -> Iterator[DataFrame]:
    """Yield runs of duplicate suffixes (``is_later``) and of the earlier suffixes they match."""
    window_size = max(1, length * 3 // 4)
    texts = blocks.rows.dropna().select("doc_id", F.lit(0).alias("start"), "text")
    segments = _filter_shared_anchors(
        _build_segments(texts, length, window_size, with_text=False)
    )
    distinct = _deduplicate_segments(segments)
    collisions = _find_bucket_collisions(distinct)
    collisions = settle(
        blocks.visit(
            collisions,
            "doc_id",
            partial(_attach_segment_text, length),
            collisions.schema,
        )
    )
    while True:
        yield _match_duplicate_segments(segments, distinct)
        yield _sort_buckets(
            collisions.filter(F.col("rivals") < sort_size),
            length,
            window_size,
            sort_size,
        )
        oversized = collisions.filter(F.col("rivals") >= sort_size)
        if oversized.isEmpty():
            return
        window_size = max(1, window_size // 4)
        segments = _build_segments(oversized, length, window_size, with_text=True)
        distinct = _deduplicate_segments(segments)
        collisions = settle(_find_bucket_collisions(distinct))


def _build_segments(
    texts: DataFrame, length: int, window_size: int, with_text: bool
) -> DataFrame:
    def segment_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(_split_long_texts(batches, length), "text"):
            yield _split_into_segments(batch, length, window_size, with_text)

    return settle(
        texts.select("doc_id", "start", "text").mapInArrow(
            segment_partition, _SEGMENT_SCHEMA
        )
    )


def _filter_shared_anchors(segments: DataFrame) -> DataFrame:
    anchors = segments.groupBy("anchor").count().filter("count > 1").select("anchor")
    return settle(skew_join(segments, anchors, "anchor"))


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Keep the first occurrence of each segment, with its occurrence count in ``copies``."""
    distinct = segments.groupBy("anchor", "digest", "n_starts", "lead", "text").agg(
        F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("copies")
    )
    return settle(distinct.select("first.*", "*").drop("first"))


def _find_bucket_collisions(distinct: DataFrame) -> DataFrame:
    """Return distinct segments that share a bucket; ``rivals`` counts the others in that bucket."""
    collision_counts = distinct.groupBy("anchor").agg(
        (F.count("*") - 1).alias("rivals")
    )
    return skew_join(
        distinct.drop("copies"), collision_counts.filter("rivals > 0"), "anchor"
    )


def _match_duplicate_segments(segments: DataFrame, distinct: DataFrame) -> DataFrame:
    join_key = F.struct("anchor", "digest").alias("content")
    position = F.struct("doc_id", "start")
    originals = distinct.filter("copies > 1").select(join_key, position.alias("first"))
    duplicates = skew_join(
        segments.select(join_key, "doc_id", "start", "n_starts"), originals, "content"
    )
    is_later = (position != F.col("first")).alias("is_later")
    return settle(duplicates.select("doc_id", "start", "n_starts", is_later))


def _sort_buckets(
    segments: DataFrame, length: int, window_size: int, sort_size: int
) -> DataFrame:
    """Sort and match suffixes in groups of about ``sort_size`` segments; most buckets are tiny."""
    n_groups = max(1, ceil(segments.count() / sort_size))

    def match_group(table: pa.Table) -> pa.Table:
        return _match_suffixes(table, length, window_size)

    grouped = segments.withColumn("load", F.pmod("anchor", F.lit(n_groups))).groupBy(
        "load"
    )
    return settle(grouped.applyInArrow(match_group, _MATCH_SCHEMA))


def _split_long_texts(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Split long texts into overlapping chunks so each ``length``-byte window is in exactly one."""
    for batch in rebatch_by_bytes(batches, "text"):
        chunks = [
            (doc_id, start + offset, text[offset : offset + BATCH_BYTES + length - 1])
            for doc_id, start, text in zip(*batch.to_pydict().values())
            for offset in range(0, len(text) - length + 1, BATCH_BYTES)
        ]
        if chunks:
            yield pa.record_batch(
                [list(column) for column in zip(*chunks)], batch.schema.names
            )


def _split_into_segments(
    chunks: pa.RecordBatch, length: int, window_size: int, with_text: bool
) -> pa.RecordBatch:
    doc_id, base = numbers(chunks, "doc_id", "start")
    texts = chunks["text"].to_pylist()
    chunk_idx, start, n_starts, lead = anchored_runs(texts, length, window_size)
    segment_texts = [
        texts[row][first:end]
        for row, first, end in np.stack(
            [chunk_idx, start, start + n_starts + length - 1], 1
        ).tolist()
    ]
    width = length - window_size + 1
    anchors = [
        xxh3_64_intdigest(text[pos : pos + width])
        for text, pos in zip(segment_texts, lead.tolist())
    ]
    digests = [xxh3_64_intdigest(text, 1) for text in segment_texts]
    return pa.record_batch(
        {
            "doc_id": doc_id[chunk_idx],
            "start": base[chunk_idx] + start,
            "n_starts": n_starts,
            "lead": lead,
            "anchor": np.array(anchors, np.uint64).view(np.int64),
            "digest": np.array(digests, np.uint64).view(np.int64),
            "text": pa.array(
                segment_texts if with_text else [None] * len(segment_texts), pa.binary()
            ),
        }
    )


def _attach_segment_text(length: int, docs: pa.Table, segments: pa.Table) -> pa.Table:
    texts = dict(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()))
    locations = zip(
        *segments.select(["doc_id", "start", "n_starts"]).to_pydict().values()
    )
    segment_texts = [
        texts[doc_id][start : start + count + length - 1]
        for doc_id, start, count in locations
    ]
    return segments.drop(["block", "text"]).append_column(
        "text", pa.array(segment_texts, pa.binary())
    )


def _match_suffixes(segments: pa.Table, length: int, window_size: int) -> pa.Table:
    doc_id, start, lead = numbers(segments, "doc_id", "start", "lead")
    segments = segments.take(np.lexsort((start + lead, doc_id)))
    doc_id, start, n_starts, lead, anchor = numbers(
        segments, "doc_id", "start", "n_starts", "lead", "anchor"
    )
    # Align all anchors in one column so that matching suffixes start in the same column. Within a
    # column, row order matches the order of positions in the corpus.
    left_pad = window_size - 1 - lead
    width = window_size - 1 + length
    pads_and_texts = zip(left_pad.tolist(), segments["text"].to_pylist())
    matrix = b"".join(
        (bytes(pad) + text).ljust(width, b"\0") for pad, text in pads_and_texts
    )
    matrix = np.frombuffer(matrix, np.uint8).reshape(-1, width)

    flags = np.zeros((len(matrix), window_size + 1), np.int8)
    for column, order, lcp in sorted_suffixes(matrix, anchor, window_size - 1):
        valid = np.flatnonzero(
            ((left_pad <= column) & (column < left_pad + n_starts))[order]
        )
        rows = order[valid]
        match_lengths, match_ranks = longest_previous_factors(
            rows, np.minimum.reduceat(lcp, valid)
        )
        is_duplicate = match_lengths >= length
        flags[rows[match_ranks[is_duplicate]], column] = _FIRST
        flags[rows[is_duplicate], column] = _LATER

    flags = flags.ravel()
    run_starts, sizes = runs(flags)
    run_starts, sizes = run_starts[flags[run_starts] > 0], sizes[flags[run_starts] > 0]
    row, column = np.divmod(run_starts, window_size + 1)
    columns = [
        doc_id[row],
        start[row] + column - left_pad[row],
        sizes,
        flags[run_starts] == _LATER,
    ]
    return pa.table(columns, ["doc_id", "start", "n_starts", "is_later"])


def _remove_matches(length: int, docs: pa.Table, matches: pa.Table) -> pa.Table:
    texts = docs["text"].to_pylist()
    n_bytes = np.array([len(text or b"") for text in texts], np.int64)
    doc_id, start, n_starts = numbers(matches, "doc_id", "start", "n_starts")
    # Leave a one-byte gap between texts so spans from adjacent documents are not merged.
    bases = sizes_to_offsets(n_bytes + 1)
    start = (
        start + bases[np.searchsorted(docs["doc_id"].drop_null().to_numpy(), doc_id)]
    )
    starts, ends = merge_spans(start, start + n_starts + length - 1)
    offsets = np.searchsorted(starts, bases)
    shift = np.repeat(bases[:-1], np.diff(offsets))
    starts, ends = starts - shift, ends - shift
    cleaned_texts = [
        remove_spans(text, starts[first:last], ends[first:last])
        for text, first, last in zip(texts, offsets.tolist(), offsets[1:].tolist())
    ]
    spans = to_list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), offsets
    )
    columns = [docs["doc_id"], pa.array(cleaned_texts, pa.binary()), n_bytes, spans]
    return pa.table(columns, ["doc_id", "kept", "n_bytes", "spans"])
