"""Tests for word splitting, fingerprinting, fingerprint lookup, tiling and prefix sums."""

from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotemill.llm.arrays import merge_spans
from quotemill.llm.census import LookupRequest, lookup_fingerprints
from quotemill.llm.cluster import ship_package
from quotemill.llm.ordering import uniform, with_prefix_sum
from quotemill.llm.rows import Blocks
from quotemill.llm.tiles import assign_tiles
from quotemill.llm.words import CASE_SENSITIVE, Fingerprints, Words
from tests.llm.brute_force import find_covered_spans, windows

TEXTS = st.lists(
    st.none() | st.text("ab\x00é \n", max_size=60).map(str.encode), max_size=6
)


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(1, 3))
def test_fingerprints_match_iff_ngrams_match(texts, length):
    words = Words(texts, CASE_SENSITIVE)
    starts, _ = words.windows(length)
    expected = [
        b" ".join(x) for text in texts for x in windows((text or b"").split(), length)
    ]
    assert [words.phrase(start, length) for start in starts] == expected
    fingerprints = Fingerprints(words).of(starts, length).tolist()
    assert (
        len(set(zip(fingerprints, expected)))
        == len(set(fingerprints))
        == len(set(expected))
    )


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6))))
def test_merge_spans_preserves_covered_positions(spans):
    starts, sizes = np.array(spans, np.int64).reshape(-1, 2).T
    covered = {start + offset for start, size in spans for offset in range(size)}
    assert list(zip(*merge_spans(starts, starts + sizes))) == find_covered_spans(
        covered
    )


@pytest.mark.parametrize("fan_out", [3, 100])
def test_fingerprint_lookup_returns_min_value_regardless_of_fan_out(spark, fan_out):
    ship_package(spark)
    docs = spark.range(-300, 300).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 0, id * id % 97) AS k"
    )

    def build_request(block: pa.Table) -> LookupRequest:
        def build_result(min_values: np.ndarray) -> pa.Table:
            return pa.table({"doc_id": block["doc_id"], "smallest": min_values[0]})

        keys = block["k"].to_numpy().astype(np.uint64)
        return LookupRequest(keys, block["doc_id"].to_numpy()[None], build_result)

    result_df = lookup_fingerprints(
        Blocks.of(docs, F.lit(1), 30),
        build_request,
        "doc_id long, smallest long",
        fan_out,
    )
    key_by_id = dict(docs.collect())
    min_id_by_key = {key: doc_id for doc_id, key in reversed(key_by_id.items())}
    assert dict(result_df.collect()) == {
        doc_id: min_id_by_key[key] for doc_id, key in key_by_id.items()
    }


def test_tiles_cover_cross_family_pairs_once_and_skip_pairs_within_large_family(spark):
    members = [(1, x, 7 if x < 400 else None if x % 2 else 8) for x in range(425)]
    members += [(2, 1, 7), (2, 2, 7), (3, 5, None), (4, 1, None), (4, 2, None)]
    tiled_df = assign_tiles(
        spark.createDataFrame(members, "bucket long, id long, family long"), "id", 10
    )
    tiles = defaultdict(list)
    for row in tiled_df.collect():
        tiles[row.bucket, row.low_chunk, row.high_chunk].append(row)
    pair_counts = Counter(
        (bucket, *sorted((a.id, b.id)))
        for (bucket, low, high), tile in tiles.items()
        for a, b in combinations(tile, 2)
        if low == high or a.chunk != b.chunk
    )
    for (bucket_a, a, family_a), (bucket_b, b, family_b) in combinations(members, 2):
        if bucket_a == bucket_b and (family_a is None or family_a != family_b):
            assert pair_counts[bucket_a, a, b] == 1
    assert not any(b < 400 for bucket, _, b in pair_counts if bucket < 3)
    assert max(map(len, tiles.values())) < 40


def test_prefix_sum_matches_sequential_sum_per_group(spark):
    df = spark.range(500).withColumns(
        {"hot": F.col("id") % 9 > 0, "draw": uniform("id")}
    )
    actual = with_prefix_sum(
        df, "before", F.col("id") % 4, "draw", "id", ["hot"]
    ).collect()
    for is_hot_key in (False, True):
        group = sorted(
            (row for row in actual if row.hot == is_hot_key), key=lambda row: row.draw
        )
        assert [row.before for row in group] == [
            0,
            *accumulate(row.id % 4 for row in group),
        ][:-1]
