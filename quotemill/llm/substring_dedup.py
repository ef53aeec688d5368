"""Deduplicate passages across documents by compacting a word-level De Bruijn graph.

Each window of ``k`` words is an edge from the node for its first ``k - 1`` words to the node for
its last ``k - 1``. An edge is identified by its *source coordinates*: the document id and word
offset of its first occurrence. A passage repeated in a later document is a walk over edges with
consecutive coordinates.

A junction is a node where such a walk enters or leaves a path. As in TwoPaCo (Minkin et al. 2016),
only junctions are materialized as rows, and joining each to the next compacts the nonbranching
path between them into one unitig. Each unitig is read once from its source, regardless of how many
documents contain it, and every walk is verified against the source before any text is removed.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.llm.arrays import (
    to_list_array,
    merge_spans,
    numbers,
    segment_ids,
    runs,
    mix64,
    remove_spans,
)
from quotemill.llm.census import LookupRequest, lookup_fingerprints
from quotemill.llm.cluster import settle, ship_package
from quotemill.llm.rows import BLOCK_BYTES, Blocks, texts_by_id
from quotemill.llm.words import CASE_SENSITIVE, Fingerprints, Words
from quotemill.operators.joins import salted_join

WINDOW_WORDS = 13

_WALK_SCHEMA = "doc_id bigint, start bigint, source_id bigint, head bigint, tail bigint"
_CHECKSUM_SCHEMA = (
    "source_id bigint, head bigint, tail bigint, sum_at_head bigint, sum_at_tail bigint"
)
_RESULT_SCHEMA = (
    "doc_id bigint, text binary, n_words bigint, n_removed bigint, "
    "spans array<struct<start: bigint, end: bigint, source_id: bigint, source_start: bigint>>"
)


def remove_repeated_passages(
    docs: DataFrame,
    k: int = WINDOW_WORDS,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every ``k``-word window that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared case-sensitively. Returns one row per document
    with ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and ``spans``. Spans are the
    removed half-open word ranges, which may overlap, each with the location of its first occurrence.

    Null, empty and short texts are unchanged. Among identical texts, the one with the smallest id
    is kept intact. Passages repeated only within one document are also kept. Texts are never
    truncated. Rows with the same id are deduplicated, keeping the maximum text value. Rows with a
    null id are excluded from matching. Other columns are ignored, and empty input returns an empty
    result. An edge fingerprint collision can cause a duplicate window to be missed, but
    verification against the source prevents false removals.
    """
    blocks = _build_blocks(docs, id_col, text_col, block_bytes)
    walks = _find_walks(blocks, k)
    unitigs = settle(
        blocks.visit(
            _build_unitigs(walks),
            "source_id",
            partial(_checksum_unitigs, k),
            _CHECKSUM_SCHEMA,
        )
    )
    candidates = walks
    for end in ("head", "tail"):
        checksums = unitigs.select("source_id", end, f"sum_at_{end}")
        candidates = salted_join(
            candidates, checksums, "source_id", also_on=[end], sized_by=walks
        )
    cleaned = blocks.visit(
        candidates, "doc_id", partial(_verify_and_remove, k), _RESULT_SCHEMA
    )
    return cleaned.withColumn("text", F.col("text").cast("string"))


def find_repeated_passages(
    docs: DataFrame,
    k: int = WINDOW_WORDS,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the repeated passages (unitigs), for inspecting the most duplicated content.

    Each row has ``source_id``, ``source_start``, ``n_words`` and the number of ``copies`` in later
    documents. Edge cases are handled as in `remove_repeated_passages`.
    """
    unitigs = _build_unitigs(
        _find_walks(_build_blocks(docs, id_col, text_col, BLOCK_BYTES), k)
    )
    n_words = F.col("tail") - F.col("head") + k - 1
    return unitigs.select(
        "source_id",
        F.col("head").alias("source_start"),
        n_words.alias("n_words"),
        "copies",
    )


def _build_blocks(
    docs: DataFrame, id_col: str, text_col: str, block_bytes: int
) -> Blocks:
    ship_package(docs.sparkSession)
    return Blocks.of(
        texts_by_id(docs, id_col, text_col), F.octet_length("text"), block_bytes
    )


def _find_walks(blocks: Blocks, k: int) -> DataFrame:
    """Find runs of edges that match an earlier document from its node ``head`` to ``tail``."""
    if k < 1:
        raise ValueError("k must be at least 1")
    return settle(
        lookup_fingerprints(blocks, partial(_build_source_request, k), _WALK_SCHEMA)
    )


def _build_source_request(k: int, docs: pa.Table) -> LookupRequest:
    docs = docs.filter(docs["doc_id"].is_valid())
    words = Words(docs["text"].to_pylist(), CASE_SENSITIVE)
    window_starts, counts = words.windows(k)
    doc_idx = segment_ids(counts)
    coords = np.stack(
        [docs["doc_id"].to_numpy()[doc_idx], window_starts - words.offsets[doc_idx]]
    )

    def build_walks(source_coords: np.ndarray) -> pa.Table:
        repeated_idx = np.flatnonzero(source_coords[0] < coords[0])
        (doc_id, start), (source_id, node) = (
            coords[:, repeated_idx],
            source_coords[:, repeated_idx],
        )
        run_starts, run_lengths = runs(
            doc_id, start - np.arange(len(start)), source_id, node - start
        )
        columns = [
            doc_id[run_starts],
            start[run_starts],
            source_id[run_starts],
            node[run_starts],
            node[run_starts] + run_lengths,
        ]
        return pa.table(columns, ["doc_id", "start", "source_id", "head", "tail"])

    return LookupRequest(Fingerprints(words).of(window_starts, k), coords, build_walks)


def _build_unitigs(walks: DataFrame) -> DataFrame:
    """Build the repeated paths between adjacent junctions, at most one per source word."""
    endpoints = walks.select(
        "source_id", F.posexplode(F.array("head", "tail")).alias("leaves", "node")
    )
    junctions = endpoints.groupBy("source_id", "node").agg(
        F.sum(1 - 2 * F.col("leaves")).alias("gain")
    )
    source_window = Window.partitionBy("source_id").orderBy("node")
    junctions = junctions.withColumns(
        {
            "step": F.row_number().over(source_window),
            "copies": F.sum("gain").over(source_window),
        }
    )
    heads = junctions.filter("copies > 0").withColumnRenamed("node", "head")
    tails = junctions.selectExpr("source_id", "step - 1 AS step", "node AS tail")
    return heads.join(tails, ["source_id", "step"]).select(
        "source_id", "head", "tail", "copies"
    )


class _CheckSums:
    """Prefix XOR checksums over a block's edges, using a hash independent of the fingerprints."""

    def __init__(self, docs: pa.Table, k: int):
        self.texts = docs["text"].to_pylist()
        self.words = Words(self.texts, CASE_SENSITIVE)
        self._ids = docs["doc_id"].drop_null().to_numpy()
        # Combine half-window hashes recursively to avoid a polynomial hash's systematic collisions.
        edge_hashes, width = self.words.hashes(seed=1), 1
        while step := min(width, k - width):
            edge_hashes = mix64(edge_hashes[:-step] * np.uint64(3) + edge_hashes[step:])
            width = width + step
        self._sums = np.append(0, np.bitwise_xor.accumulate(edge_hashes).view(np.int64))

    def rows_of(self, doc_ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._ids, doc_ids)

    def at(self, doc_ids: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return self._sums[self.words.offsets[self.rows_of(doc_ids)] + nodes]


def _checksum_unitigs(k: int, docs: pa.Table, unitigs: pa.Table) -> pa.Table:
    source_id, head, tail = numbers(unitigs, "source_id", "head", "tail")
    checksums = _CheckSums(
        docs.filter(pc.is_in(docs["doc_id"], pa.array(source_id))), k
    )
    columns = [
        source_id,
        head,
        tail,
        checksums.at(source_id, head),
        checksums.at(source_id, tail),
    ]
    return pa.table(
        columns, ["source_id", "head", "tail", "sum_at_head", "sum_at_tail"]
    )


def _verify_and_remove(k: int, docs: pa.Table, walks: pa.Table) -> pa.Table:
    checksums = _CheckSums(docs, k)
    walks = walks.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    doc_id, start, source_id, head, tail, head_checksum, tail_checksum = numbers(
        walks,
        "doc_id",
        "start",
        "source_id",
        "head",
        "tail",
        "sum_at_head",
        "sum_at_tail",
    )
    last_node = start + tail - head
    is_match = (
        checksums.at(doc_id, start) ^ checksums.at(doc_id, last_node)
        == head_checksum ^ tail_checksum
    )
    start = start[is_match]
    end = last_node[is_match] + k - 1
    offsets = np.searchsorted(
        checksums.rows_of(doc_id[is_match]), np.arange(len(docs) + 1)
    )

    texts = checksums.texts
    n_removed = np.zeros(len(docs), np.int64)
    for row in np.flatnonzero(np.diff(offsets)):
        doc_slice = slice(offsets[row], offsets[row + 1])
        starts, ends = merge_spans(start[doc_slice], end[doc_slice])
        n_removed[row] = (ends - starts).sum()
        texts[row] = remove_spans(
            texts[row], *checksums.words.byte_spans(row, starts, ends)
        )
    spans = pa.StructArray.from_arrays(
        [start, end, source_id[is_match], head[is_match]],
        ["start", "end", "source_id", "source_start"],
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "text": pa.array(texts, pa.binary()),
            "n_words": checksums.words.counts,
            "n_removed": n_removed,
            "spans": to_list_array(spans, offsets),
        }
    )
