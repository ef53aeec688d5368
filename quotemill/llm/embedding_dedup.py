"""Deduplicate embeddings with random-hyperplane LSH, cosine similarity and connected components.

Each hash table buckets a vector by the signs of its random projections (Charikar 2002). Vectors in
a bucket are compared with tiled matrix products. Each tile returns a link count and one connecting
edge per vector instead of every matching pair.

There are dozens of tables, so full vectors are not shuffled to each one. A *sketch* of the leading
sign bits is shuffled instead, and a vector is joined only to the tiles where its sketch found a new
candidate pair. Tables are processed a few per pass, so shuffle disk usage does not grow with the
number of tables.

Large duplicate groups skip pairwise comparison. Identical vectors are collapsed into one weighted
vector. Vectors within half the threshold angle of a common centroid form a *clique*: the triangle
inequality guarantees that they are all linked, so their links are counted without comparing them.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import accumulate
from math import acos, ceil, comb, cos, log, log1p, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import (
    to_list_array,
    numbers,
    concat_ranges,
    flatten_list_array,
)
from quotemill.llm.cluster import skew_join, settle, ship_package
from quotemill.llm.rows import deduplicate_by_id
from quotemill.llm.tiles import TILE_KEYS, assign_tiles
from quotemill.operators.components import connected_components

MIN_COSINE = 0.9
MIN_BITS = 8
CHUNK_ROWS = 1024
TABLES_PER_PASS = 16
SKETCH_BITS = 256
# Fraction of the false-negative budget allocated to the sketches; the rest goes to the hash tables.
SKETCH_MISS_RATE = 0.01
# Number of vectors sampled to find clique centroids. Centroids only save comparisons and do not
# change which pairs qualify as links.
CENTROID_SAMPLE_SIZE = 2048
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class Hyperplanes:
    """``tables`` independent sets of ``bits`` random hyperplanes each."""

    tables: int
    bits: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls, n_vectors: int, min_cosine: float, recall: float
    ) -> "Hyperplanes":
        """Choose the LSH parameters for an input size.

        ``bits`` targets a few hundred vectors per bucket, and ``tables`` achieves ``recall`` for
        pairs exactly at ``min_cosine``.
        """
        bits = max(MIN_BITS, ceil(log2(max(n_vectors, 1) / (CHUNK_ROWS / 2))))
        collision_prob = (1 - acos(min_cosine) / pi) ** bits
        return cls(ceil(log(1 - recall) / log1p(-collision_prob)), bits)

    def signs(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's sign bits in table order, at least ``SKETCH_BITS`` per vector.

        Vectors and hyperplanes are quantised to integers so that their products are exact. Signs
        are therefore deterministic across machines and batches, and tiles can recompute buckets.
        """
        return (
            np.rint(vectors * 2**20) @ _build_projection_matrix(self, vectors.shape[1])
            > 0
        )

    def codes(self, signs: np.ndarray) -> np.ndarray:
        """Pack ``signs`` into a bucket id for each table whose bits are all present."""
        n_tables = min(signs.shape[1] // self.bits, self.tables)
        by_table = signs[:, : n_tables * self.bits].reshape(
            len(signs), n_tables, self.bits
        )
        return by_table @ (1 << np.arange(self.bits))

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each table."""
        return self.codes(self.signs(vectors))


@lru_cache(maxsize=4)
def _build_projection_matrix(hyperplanes: Hyperplanes, width: int) -> np.ndarray:
    """Build a matrix with one column per table hyperplane, plus any needed to fill a sketch."""
    rng = np.random.default_rng(hyperplanes.seed)
    n_planes = hyperplanes.tables * hyperplanes.bits
    shapes = [(width, n_planes), (width, max(SKETCH_BITS - n_planes, 0))]
    return np.rint(np.hstack([rng.normal(0, 2**10, shape) for shape in shapes]))


def max_hamming_distance(min_cosine: float, miss_prob: float) -> int:
    """Return the Hamming distance cutoff for sketches.

    A pair exactly at ``min_cosine`` exceeds the cutoff with probability at most ``miss_prob``.
    """
    n_bits, p = SKETCH_BITS, acos(min_cosine) / pi
    probabilities = (
        comb(n_bits, n) * p**n * (1 - p) ** (n_bits - n) for n in range(n_bits, 0, -1)
    )
    return n_bits - sum(
        tail_prob <= miss_prob for tail_prob in accumulate(probabilities)
    )


def similar_vector_groups(
    df: DataFrame,
    min_cosine: float = MIN_COSINE,
    *,
    recall: float = 0.9999,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    chunk_rows: int = CHUNK_ROWS,
    tables_per_pass: int = TABLES_PER_PASS,
) -> DataFrame:
    """Link and group vectors whose double-precision cosine similarity is at least ``min_cosine``.

    Pairs below the threshold are never linked. A pair exactly at the threshold is found with
    probability ``recall`` at any input size, and more similar pairs with higher probability.
    Returns one row per vector with ``vec_id``, ``n_links``, ``component_id`` (the smallest id in
    its connected component) and ``kept`` (whether that id is its own).

    Vectors that are null, empty or zero, or that contain a null or non-finite value, are never
    linked; neither are vectors of different dimensions. Rows are deduplicated by id, keeping the
    greatest vector. Rows with a null id are kept, with no links and a null component. Other
    columns are ignored, and empty input returns no rows.

    ``chunk_rows`` limits memory per task, and ``tables_per_pass`` limits shuffle disk usage.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ValueError("min_cosine and recall must lie between 0 and 1")
    if chunk_rows < 1 or tables_per_pass < 1:
        raise ValueError("chunk_rows and tables_per_pass must be positive")
    ship_package(df.sparkSession)
    vectors_df = _with_digest(df, id_col, vector_col)
    distinct_df = settle(
        vectors_df.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("vec_id"),
            F.count("*").alias("weight"),
            F.first("vector").alias("vector"),
        )
    )
    miss_prob = (1 - recall) * SKETCH_MISS_RATE
    hyperplanes = Hyperplanes.sized_for(
        distinct_df.count(), min_cosine, recall + miss_prob
    )
    hashed_df = settle(_hash_vectors(distinct_df, hyperplanes, min_cosine))
    max_distance = max_hamming_distance(min_cosine, miss_prob)
    candidate_dfs = [
        _find_candidates(
            _assign_buckets(hashed_df, first_table, tables_per_pass),
            hyperplanes,
            max_distance,
            chunk_rows,
        )
        for first_table in range(0, hyperplanes.tables, tables_per_pass)
    ]

    def verify_candidates(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, hyperplanes, min_cosine)

    tiles_df = reduce(DataFrame.unionByName, candidate_dfs).join(
        distinct_df.drop("digest"), "vec_id"
    )
    links_df = tiles_df.groupBy(*TILE_KEYS).applyInArrow(
        verify_candidates, "vec_id bigint, links bigint, root bigint"
    )
    links_df = settle(links_df.unionByName(_clique_links(hashed_df)))

    components_df = connected_components(
        links_df.select("vec_id", "root")
    ).withColumnRenamed("node", "vec_id")
    digest_groups_df = (
        distinct_df.join(
            links_df.groupBy("vec_id").agg(F.sum("links").alias("links")),
            "vec_id",
            "left",
        )
        .join(components_df, "vec_id", "left")
        .selectExpr(
            "digest", "weight - 1 + nvl(links, 0) AS links", "nvl(root, vec_id) AS root"
        )
    )
    component_id = F.coalesce("root", "vec_id")
    return skew_join(
        vectors_df.drop("vector"), digest_groups_df, "digest", "left"
    ).select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _with_digest(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Deduplicate by id and add a 128-bit vector hash, null for invalid vectors and null ids."""
    vectors_df = deduplicate_by_id(
        df.select(
            F.col(id_col).cast("bigint").alias("vec_id"),
            F.col(vector_col).alias("vector"),
        )
    )
    # Spark orders NaN above infinity, so checking the maximum magnitude detects both.
    max_abs = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    is_valid = (
        (max_abs > 0)
        & (max_abs < float("inf"))
        & ~F.exists("vector", lambda x: x.isNull())
    )
    digest = F.array(F.xxhash64("vector"), F.xxhash64(F.size("vector"), "vector"))
    return vectors_df.withColumn(
        "digest", F.when(is_valid & F.col("vec_id").isNotNull(), digest)
    )


def _matrices_by_dimension(
    column: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and a matrix per dimension, scaled by powers of two to avoid overflow."""
    values, offsets = flatten_list_array(column)
    widths = np.diff(offsets)
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        matrix = (
            values[concat_ranges(offsets[rows], widths[rows])]
            .reshape(-1, width)
            .astype(np.float64)
        )
        _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
        yield rows, np.ldexp(matrix, -exponents)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    products = left @ right.T
    products /= np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    return products


def _estimate_centroids(
    distinct_df: DataFrame, clique_threshold: float
) -> dict[int, np.ndarray]:
    """Return the centroids of tight clusters found in a sample, keyed by vector dimension."""
    sample = (
        distinct_df.orderBy("digest")
        .limit(CENTROID_SAMPLE_SIZE)
        .select("vector")
        .toArrow()
    )
    centroids_by_width = {}
    for _, matrix in _matrices_by_dimension(sample["vector"]):
        unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        adjacency = unit_vectors @ unit_vectors.T >= clique_threshold
        unassigned = np.ones(len(unit_vectors), bool)
        centroids = []
        for row in np.argsort(-adjacency.sum(axis=1), kind="stable"):
            in_cluster = adjacency[row] & unassigned
            if unassigned[row] and in_cluster.sum() > 2:
                centroids.append(unit_vectors[in_cluster].mean(axis=0))
                unassigned &= ~in_cluster
        if centroids:
            centroids_by_width[matrix.shape[1]] = np.array(centroids)
    return centroids_by_width


def _hash_vectors(
    distinct_df: DataFrame, hyperplanes: Hyperplanes, min_cosine: float
) -> DataFrame:
    """Compute each distinct vector's ``sketch``, ``codes`` and nullable clique id (``family``)."""
    clique_threshold = cos(acos(min_cosine) / 2) + _ROUNDING_MARGIN
    centroids_by_width = _estimate_centroids(distinct_df, clique_threshold)

    def hash_rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for rows, matrix in _matrices_by_dimension(batch["vector"]):
            width = matrix.shape[1]
            clique_ids = pa.nulls(len(rows), pa.int64())
            if width in centroids_by_width:
                in_clique = (
                    _cosine_similarities(matrix, centroids_by_width[width])
                    >= clique_threshold
                )
                centroid_ids = width * CENTROID_SAMPLE_SIZE + in_clique.argmax(axis=1)
                clique_ids = pa.array(centroid_ids, mask=~in_clique.any(axis=1))
            signs = hyperplanes.signs(matrix)
            offsets = np.arange(len(rows) + 1) * hyperplanes.tables
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"].take(rows),
                    "weight": batch["weight"].take(rows),
                    "family": clique_ids,
                    "width": np.full(len(rows), width),
                    "sketch": list(
                        map(bytes, np.packbits(signs[:, :SKETCH_BITS], axis=1))
                    ),
                    "codes": to_list_array(hyperplanes.codes(signs).ravel(), offsets),
                }
            )

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), CHUNK_ROWS):
                yield from hash_rows(batch.slice(start, CHUNK_ROWS))

    schema = (
        "vec_id bigint, weight bigint, family bigint, "
        "width bigint, sketch binary, codes array<bigint>"
    )
    return distinct_df.drop("digest").mapInArrow(hash_batches, schema)


def _clique_links(hashed_df: DataFrame) -> DataFrame:
    members_df = hashed_df.dropna(subset="family")
    cliques_df = members_df.groupBy("family").agg(
        F.sum("weight").alias("total"), F.min("vec_id").alias("root")
    )
    # Safe to broadcast: there are fewer than CENTROID_SAMPLE_SIZE cliques.
    joined_df = members_df.join(F.broadcast(cliques_df), "family")
    return joined_df.selectExpr("vec_id", "total - weight AS links", "root")


def _assign_buckets(hashed_df: DataFrame, first_table: int, n_tables: int) -> DataFrame:
    """Explode each vector into one row per table, for up to ``n_tables`` from ``first_table``."""
    exploded_df = hashed_df.select(
        "*", F.posexplode(F.slice("codes", first_table + 1, n_tables))
    )
    table = F.col("pos") + first_table
    bucket = F.xxhash64("width", table, "col").alias("bucket")
    return exploded_df.select(
        "vec_id", "family", "sketch", table.alias("table"), bucket
    )


def _find_candidates(
    bucketed_df: DataFrame, hyperplanes: Hyperplanes, max_distance: int, chunk_rows: int
) -> DataFrame:
    """Return tile rows in new pairs whose sketches differ by at most ``max_distance`` bits."""

    def filter_by_sketch(tile: pa.Table) -> pa.Table:
        packed = np.frombuffer(b"".join(tile["sketch"].to_numpy()), np.uint8)
        signs = np.unpackbits(packed).reshape(-1, SKETCH_BITS)
        sign_vectors = 1 - 2 * signs.astype(np.float32)
        min_dot_product = SKETCH_BITS - 2 * max_distance
        candidate_rows, src, dst = _find_new_pairs(
            tile,
            similar=lambda left, right: sign_vectors[left] @ sign_vectors[right].T
            >= min_dot_product,
            buckets=lambda rows: hyperplanes.codes(signs[rows]),
        )
        return tile.drop_columns("sketch").take(candidate_rows[np.union1d(src, dst)])

    tiles_df = assign_tiles(bucketed_df, "vec_id", chunk_rows)
    return settle(
        tiles_df.groupBy(*TILE_KEYS).applyInArrow(
            filter_by_sketch, tiles_df.drop("sketch").schema
        )
    )


def _find_new_pairs(
    tile: pa.Table,
    similar: Callable[[np.ndarray, np.ndarray], np.ndarray],
    buckets: Callable[[np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find a tile's ``similar`` pairs that share no clique and no bucket in an earlier table.

    Returns ``(rows, src, dst)``: ``rows`` holds row indices into the tile, and ``src`` and ``dst``
    hold the endpoints of each pair as indices into ``rows``.
    """
    chunk, table, left_chunk, right_chunk = numbers(
        tile, "chunk", "table", *TILE_KEYS[1:]
    )
    clique_ids = tile["family"].fill_null(-1).to_numpy()
    left = np.flatnonzero(chunk == left_chunk)
    right = np.flatnonzero(chunk == right_chunk)
    src, dst = np.nonzero(similar(left, right))
    src, dst = left[src], right[dst]
    is_new = (clique_ids[src] != clique_ids[dst]) | (clique_ids[src] < 0)
    if left_chunk[0] == right_chunk[0]:
        is_new &= src < dst

    rows, endpoints = np.unique(
        np.stack([src[is_new], dst[is_new]]), return_inverse=True
    )
    src, dst = endpoints.reshape(2, -1)
    for earlier_buckets in buckets(rows).T[: table[0]]:
        buckets_differ = earlier_buckets[src] != earlier_buckets[dst]
        src = src[buckets_differ]
        dst = dst[buckets_differ]
    return rows, src, dst


def _compare_tile(
    tile: pa.Table, hyperplanes: Hyperplanes, min_cosine: float
) -> pa.Table:
    """Verify a tile's new pairs by exact cosine; return link counts and local component roots."""
    vec_id, weight = numbers(tile, "vec_id", "weight")
    _, matrix = next(_matrices_by_dimension(tile["vector"]))
    matched_rows, src, dst = _find_new_pairs(
        tile,
        similar=lambda left, right: _cosine_similarities(matrix[left], matrix[right])
        >= min_cosine,
        buckets=lambda rows: hyperplanes.buckets(matrix[rows]),
    )
    vec_id = vec_id[matched_rows]
    weight = weight[matched_rows]
    link_counts = np.zeros(len(matched_rows), np.int64)
    np.add.at(link_counts, src, weight[dst])
    np.add.at(link_counts, dst, weight[src])
    root = vec_id[_local_components(len(matched_rows), src, dst)]
    return pa.table({"vec_id": vec_id, "links": link_counts, "root": root}).filter(
        link_counts > 0
    )


def _local_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each connected component by its smallest node via union-find with path compression."""
    labels = np.arange(n_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels != labels[labels]).any():
            labels = labels[labels]
        labels_differ = labels[src] != labels[dst]
        src = labels[src[labels_differ]]
        dst = labels[dst[labels_differ]]
    return labels
