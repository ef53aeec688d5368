"""Near-duplicate detection with MinHash, LSH banding, exact verification and connected components.

Two texts are a candidate pair if their signatures match in an entire band. Buckets are never
exploded into all of their pairs, and no candidate is dropped:

1. Deduplicate texts with identical shingle sets.
2. Compare each bucket member with the bucket's representative (its smallest id), first by
   signature and then by full shingle set. This links nearly all duplicate groups in linear time.
3. In buckets that still span several components, prune texts that share too few shingles with all
   other components combined to reach the threshold. This eliminates buckets caused by boilerplate.
4. Compare the remaining texts in tiles, emitting only edges that merge different components.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from quotemill.llm.arrays import (
    rebatch_by_bytes,
    to_list_array,
    numbers,
    sizes_to_offsets,
    segment_ids,
    segment_sums,
    concat_ranges,
    run_start_mask,
    flatten_list_array,
)
from quotemill.llm.census import LookupRequest, lookup_fingerprints
from quotemill.llm.cluster import skew_join, settle, ship_package
from quotemill.llm.rows import Blocks, deduplicate_by_id, texts_by_id
from quotemill.llm.tiles import TILE_KEYS, assign_tiles
from quotemill.llm.words import LOWER_CASE, Fingerprints, Words
from quotemill.operators.components import connected_components
from quotemill.operators.joins import salted_join

# Probability that the signature filter rejects a pair whose similarity equals the threshold.
SIGNATURE_MISS_RATE = 1e-6
_SHINGLES_PER_BLOCK = 300_000

Counts = Column | np.ndarray


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters. The default bands miss 5 per million pairs at the threshold."""

    shingle_words: int = 5
    threshold: float = 0.75
    bands: int = 32
    band_rows: int = 4
    chunk_rows: int = 256
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @cached_property
    def least_agreement(self) -> int:
        """Minimum number of matching signature values for a pair to be verified exactly."""
        num_hashes = self.bands * self.band_rows
        p = Fraction(self.threshold)
        pmf = (
            comb(num_hashes, n) * p**n * (1 - p) ** (num_hashes - n)
            for n in range(num_hashes)
        )
        return sum(cdf <= SIGNATURE_MISS_RATE for cdf in accumulate(pmf))

    def reaches(self, overlap: Counts, total: Counts) -> Counts:
        """Check whether ``overlap / total`` meets the threshold, using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return overlap * ratio.denominator >= total * ratio.numerator

    def shingle_sets(
        self, texts: Sequence[bytes | None]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes as a flat array and offsets."""
        words = Words(texts, LOWER_CASE)
        widths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        shingle_starts = concat_ranges(words.offsets[:-1], counts)
        offsets = sizes_to_offsets(counts)
        hashes = Fingerprints(words).of(shingle_starts, np.repeat(widths, counts))
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        distinct_idx = np.flatnonzero(run_start_mask(hashes, segment_ids(counts)))
        return hashes[distinct_idx].view(np.int64), np.searchsorted(
            distinct_idx, offsets
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash signature with hash functions ``a * x + b`` modulo 2 ** 32."""
        num_hashes = self.bands * self.band_rows
        hash_params = np.random.default_rng(self.seed).integers(
            0, 1 << 32, (num_hashes, 2), np.uint32
        )
        values = shingles.astype(np.uint32)
        nonempty_idx = np.flatnonzero(np.diff(offsets))
        hashed = np.empty_like(values)
        starts = offsets[nonempty_idx]
        min_hashes = np.zeros((len(offsets) - 1, num_hashes), np.uint32)
        for column, (multiplier, increment) in enumerate(hash_params):
            np.multiply(values, multiplier | np.uint32(1), out=hashed)
            hashed += increment
            min_hashes[nonempty_idx, column] = np.minimum.reduceat(hashed, starts)
        return min_hashes.view(np.int32)


def near_duplicate_groups(
    docs: DataFrame,
    method: MinHash = MinHash(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents whose shingle sets meet the Jaccard threshold, directly or transitively.

    Texts are split on ASCII whitespace, and A to Z are lowercased. A text shorter than the shingle
    size forms a single shingle. Returns one row per document with ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id in its group) and ``kept`` (true if the two ids are equal).

    Null, empty and blank texts have no shingles and never match, even with each other. Texts are
    never truncated. Rows with the same id are deduplicated, keeping the maximum text value. Rows
    with a null id never match and are kept with a null component. Other columns are ignored, and
    empty input returns an empty result.
    """
    ship_package(docs.sparkSession)
    texts = texts_by_id(docs, id_col, text_col)
    signatures = settle(_compute_signatures(texts, method))
    deduplicated = settle(
        signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"))
    )
    roots = _find_components(deduplicated.drop("digest"), texts, method)
    digest_components = _with_component(
        deduplicated.select("doc_id", "digest"), roots
    ).drop("doc_id")
    doc_components = skew_join(
        signatures.drop("signature"), digest_components, "digest", "left"
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("family", "doc_id"))
    is_kept = component.eqNullSafe(F.col("doc_id")).alias("kept")
    return doc_components.select(
        "doc_id", "n_shingles", component.alias("component_id"), is_kept
    )


def drop_near_duplicates(
    docs: DataFrame,
    method: MinHash = MinHash(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row per group from `near_duplicate_groups`, preserving all input columns.

    All rows with a null id are kept. For duplicate ids, a row with the maximum text value is used.
    """
    groups = near_duplicate_groups(docs, method, id_col=id_col, text_col=text_col)
    packed = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.struct("*").alias("row")
    )
    packed = deduplicate_by_id(
        packed, F.struct(F.col("row")[text_col], F.to_json("row"))
    )
    duplicate_ids = settle(groups.filter("NOT kept").select("doc_id"))
    return packed.join(duplicate_ids, "doc_id", "left_anti").select("row.*")


def _compute_signatures(texts: DataFrame, method: MinHash) -> DataFrame:
    def minhash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text"):
            shingles, offsets = method.shingle_sets(batch["text"].to_pylist())
            digests = [
                xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets.tolist())
            ]
            min_hashes = method.signatures(shingles, offsets)
            signatures = to_list_array(
                min_hashes.ravel(), np.arange(len(offsets)) * min_hashes.shape[1]
            )
            yield pa.record_batch(
                [batch["doc_id"], np.diff(offsets), digests, signatures],
                ["doc_id", "n_shingles", "digest", "signature"],
            )

    schema = "doc_id bigint, n_shingles bigint, digest binary, signature array<int>"
    return texts.mapInArrow(minhash_batches, schema)


def _compute_shingle_sets(texts: DataFrame, method: MinHash) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text"):
            shingles = to_list_array(*method.shingle_sets(batch["text"].to_pylist()))
            yield pa.record_batch([batch["doc_id"], shingles], ["doc_id", "shingles"])

    return texts.mapInArrow(shingle_batches, "doc_id bigint, shingles array<bigint>")


def _find_components(
    signatures: DataFrame, texts: DataFrame, method: MinHash
) -> DataFrame:
    """Return ``node`` and ``root`` for each distinct text that is connected to a smaller id."""
    members = _shared_buckets(signatures, method)
    shingle_sets = settle(
        _compute_shingle_sets(
            texts.join(members.select("doc_id").distinct(), "doc_id"), method
        )
    )
    non_representatives = members.filter("doc_id <> leader")
    roots = connected_components(
        _link_to_representatives(non_representatives, signatures, shingle_sets, method)
    )

    unresolved = _filter_mixed_buckets(
        _with_component(non_representatives.drop("leader"), roots)
    )
    if unresolved.isEmpty():
        return roots
    components = unresolved.select("doc_id", "family").distinct()
    candidates = _find_candidates(shingle_sets.join(components, "doc_id"), method)
    if candidates.isEmpty():
        return roots
    tiles = assign_tiles(
        settle(unresolved.join(candidates, "doc_id")), "doc_id", method.chunk_rows
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, method)

    by_tile = (
        tiles.join(signatures, "doc_id")
        .join(shingle_sets, "doc_id")
        .groupBy(*TILE_KEYS)
    )
    edges = settle(by_tile.applyInArrow(find_edges, "node bigint, root bigint"))
    return roots if edges.isEmpty() else connected_components(roots.unionByName(edges))


def _shared_buckets(signatures: DataFrame, method: MinHash) -> DataFrame:
    band_rows = method.band_rows
    buckets = [
        F.xxhash64(F.lit(band), F.slice("signature", band * band_rows + 1, band_rows))
        for band in range(method.bands)
    ]
    members = signatures.select(
        "doc_id", F.posexplode(F.array(*buckets)).alias("band", "bucket")
    )
    representatives = members.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("size")
    )
    return settle(
        skew_join(members, representatives.filter("size > 1").drop("size"), "bucket")
    )


def _link_to_representatives(
    members: DataFrame, signatures: DataFrame, shingle_sets: DataFrame, method: MinHash
) -> DataFrame:
    def join_pair_features(pairs: DataFrame, features: DataFrame) -> DataFrame:
        joined = salted_join(
            pairs, features.toDF("leader", "theirs"), "leader", sized_by=members
        )
        return joined.join(features.toDF("doc_id", "own"), "doc_id")

    num_matches = F.size(
        F.array_remove(F.zip_with("own", "theirs", lambda a, b: a == b), False)
    )
    pairs = join_pair_features(
        members.select("doc_id", "leader").distinct(), signatures
    )
    pairs = pairs.filter(num_matches >= method.least_agreement).select(
        "doc_id", "leader"
    )
    overlap = F.size(F.array_intersect("own", "theirs")).cast("bigint")
    is_similar = method.reaches(overlap, F.size("own") - overlap + F.size("theirs"))
    return (
        join_pair_features(pairs, shingle_sets)
        .filter(is_similar)
        .select("doc_id", "leader")
    )


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("family", F.coalesce("root", "doc_id")).drop("root")


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    bucket_flags = members.groupBy("bucket").agg(
        (F.min("family") < F.max("family")).alias("mixed")
    )
    return settle(
        skew_join(members, bucket_flags.filter("mixed").drop("mixed"), "bucket")
    )


def _find_candidates(shingle_sets: DataFrame, method: MinHash) -> DataFrame:
    """Return the ids of texts that could still match a text in another component.

    A text qualifies if enough of its shingles occur in the union of all components with smaller
    ids, or in the union of all components with larger ids.
    """
    blocks = Blocks.of(settle(shingle_sets), F.size("shingles"), _SHINGLES_PER_BLOCK)
    return settle(
        lookup_fingerprints(
            blocks, partial(_build_shingle_request, method), "doc_id bigint"
        )
    )


def _build_shingle_request(method: MinHash, docs: pa.Table) -> LookupRequest:
    doc_id, component = numbers(docs, "doc_id", "family")
    shingles, offsets = flatten_list_array(docs["shingles"])
    shingle_components = np.repeat(component, np.diff(offsets))
    # Bitwise NOT reverses the order, so the second half looks up each shingle's max component id.
    shingle_components = np.concatenate([shingle_components, ~shingle_components])

    def select_candidates(component_bounds: np.ndarray) -> pa.Table:
        is_shared = (
            (component_bounds[0] < shingle_components).reshape(2, -1).T.astype(np.int64)
        )
        max_overlap = segment_sums(is_shared, offsets).max(axis=1)
        return pa.table(
            {"doc_id": doc_id[method.reaches(max_overlap, np.diff(offsets))]}
        )

    return LookupRequest(
        np.concatenate([shingles, ~shingles]).view(np.uint64),
        shingle_components[None],
        select_candidates,
    )


def _link_tile(tile: pa.Table, method: MinHash) -> pa.Table:
    """Return edges that merge the components of similar pairs in a tile.

    Each pair is compared only in its first matching band.
    """
    component, chunk, band, low_chunk, high_chunk = numbers(
        tile, "family", "chunk", "band", *TILE_KEYS[1:]
    )
    signatures = flatten_list_array(tile["signature"])[0].reshape(
        len(tile), method.bands, method.band_rows
    )
    shingles, offsets = flatten_list_array(tile["shingles"])
    encoded = pa.array(shingles).dictionary_encode()
    codes = encoded.indices.to_numpy()
    sizes = np.diff(offsets)

    roots = component.copy()
    for row in np.flatnonzero(chunk == low_chunk):
        pair_mask = (
            np.arange(len(tile)) > row
            if low_chunk[0] == high_chunk[0]
            else chunk == high_chunk
        )
        candidates = np.flatnonzero(pair_mask & (roots != roots[row]))
        matches = signatures[candidates] == signatures[row]
        is_first_band = matches.all(axis=2).argmax(axis=1) == band[row]
        candidates = candidates[
            is_first_band & (matches.sum(axis=(1, 2)) >= method.least_agreement)
        ]
        if not len(candidates):
            continue
        has_shingle = np.zeros(len(encoded.dictionary), np.int32)
        has_shingle[codes[offsets[row] : offsets[row + 1]]] = 1
        candidate_codes = codes[concat_ranges(offsets[candidates], sizes[candidates])]
        overlap = segment_sums(
            has_shingle[candidate_codes], sizes_to_offsets(sizes[candidates])
        ).astype(np.int64)
        similar_rows = candidates[
            method.reaches(overlap, sizes[row] + sizes[candidates] - overlap)
        ]
        roots_to_merge = roots[np.append(similar_rows, row)]
        roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    changed = roots != component
    return pa.table({"node": component[changed], "root": roots[changed]})
