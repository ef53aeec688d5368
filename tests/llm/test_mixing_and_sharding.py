"""Tests for proportionate-fair (Pfair) source mixing and stratified sharding."""

from collections import Counter
from fractions import Fraction
from math import ceil, floor

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm.jobs import source_mixture
from quotemill.llm.mixing import even_sample, even_weights, mix_sources
from quotemill.llm.pfair import Pfair, build_schedule
from quotemill.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_df,
    make_edge_case_docs,
    count_rows,
)

SOURCE_SIZES = {"web": 900, "books": 300, "code": 200, "rare": 7, None: 93}
SOURCES = list(Counter(SOURCE_SIZES).elements())
DOCS = [
    (doc_id, "text", source, 1 + doc_id % 9) for doc_id, source in enumerate(SOURCES)
]
EDGE_CASE_DOCS = [
    (*doc, [None, "web"][i % 2], None)
    for i, doc in enumerate(2 * make_edge_case_docs())
]
EDGE_CASE_DOCS += EDGE_CASE_DOCS[:2]


def make_corpus(spark, rows=DOCS):
    column_types = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "tokens": pa.int32(),
    }
    return make_df(spark, rows, **column_types)


def collect_mixture(spark, data_dir, sizes):
    sources = list(Counter(sizes).elements())
    docs = pa.table({"doc_id": range(len(sources)), "source": sources})
    pq.write_table(docs, data_dir / "documents.parquet")
    return sorted(
        source_mixture(spark, str(data_dir)).collect(), key=lambda row: row.slot
    )


def compute_max_lag(sequence, weights):
    counts, lags = Counter(), [0]
    for prefix_length, source in enumerate(sequence, 1):
        counts[source] += 1
        progress = Fraction(prefix_length, sum(weights.values()))
        lags += [abs(counts[x] - weight * progress) for x, weight in weights.items()]
    return max(lags)


def schedule_by_earliest_deadline(quotas, n_slots):
    """Return the lane for each slot using brute-force earliest-deadline-first scheduling."""
    shares = {
        lane: Fraction(quota, sum(quotas.values())) for lane, quota in quotas.items()
    }
    block_counts, lanes = Counter(), []
    for slot in range(n_slots):
        released = [
            lane
            for lane, share in shares.items()
            if floor(block_counts[lane] / share) <= slot
        ]
        lanes.append(
            min(
                released, key=lambda lane: ceil((block_counts[lane] + 1) / shares[lane])
            )
        )
        block_counts[lanes[-1]] += 1
    return lanes


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=12), st.integers(1, 50))
def test_chunked_schedule_matches_single_pass_with_lag_below_one_block(
    sizes, chunk_size
):
    quotas = dict(enumerate(sizes))
    scheduler, backlog, lanes = Pfair(quotas), [], []
    for start in range(0, sum(sizes) + 1, chunk_size):
        slots = range(start, start + chunk_size)
        lanes += [block.lane for _, block in scheduler.serve(slots, list(backlog))]
        backlog = scheduler.backlog_after(slots, backlog, scheduler.left_over(slots))
        assert len(backlog) < len(quotas)
    assert lanes == schedule_by_earliest_deadline(quotas, slots.stop)
    assert compute_max_lag(lanes, quotas) < 1


@settings(database=None, deadline=None, max_examples=200)
@given(
    st.lists(st.tuples(st.integers(1, 12), st.integers(1, 5)), min_size=1, max_size=5),
    st.integers(1, 30),
)
def test_shared_lanes_give_same_schedule_as_separate_lanes(lanes, chunk_size):
    quotas, source_counts = (dict(enumerate(column)) for column in zip(*lanes))
    source_quotas = {
        (lane, i): quotas[lane] for lane in quotas for i in range(source_counts[lane])
    }
    scheduler, backlog, scheduled = Pfair(quotas, source_counts), [], []
    for start in range(0, sum(source_quotas.values()) + 1, chunk_size):
        slots = range(start, start + chunk_size)
        scheduled += [
            (block.lane, block.seat)
            for _, block in scheduler.serve(slots, list(backlog))
        ]
        backlog = scheduler.backlog_after(slots, backlog, scheduler.left_over(slots))
        assert len(backlog) <= len(lanes)
    assert scheduled == schedule_by_earliest_deadline(source_quotas, slots.stop)


@pytest.mark.parametrize("stretch_slots", [7, 5000])
def test_schedule_is_independent_of_chunk_size(spark, stretch_slots):
    quotas = dict(enumerate([701, 1, 330, 2, 97, 97, 13]))
    rows = sorted(build_schedule(spark, Pfair(quotas), 1500, stretch_slots).collect())
    assert [(row.slot, row.lane) for row in rows] == [
        *enumerate(schedule_by_earliest_deadline(quotas, 1500))
    ]


def test_weights_convert_to_integer_quotas_without_rounding():
    assert Pfair({0: 0.5, 1: 0.3, 2: 0.2, 3: 0}).quotas == {0: 5, 1: 3, 2: 2}
    assert Pfair({0: 2, 1: 2e-12}).quotas == {0: 10**12, 1: 1}
    quotas = Pfair({0: 2**0.5, 1: 1}).quotas
    assert quotas[0] / quotas[1] == 2**0.5


def test_large_mixture_preserves_exact_weights_and_rarest_source(spark):
    sizes = {"web": 170_003, "books": 89_999, "code": 40_009, "rare": 1}
    sources = list(Counter(sizes).elements())
    docs_df = spark.createDataFrame(
        pa.table({"doc_id": range(len(sources)), "source": sources})
    )
    mixed_table = (
        mix_sources(docs_df, sizes).select("slot", "source").toArrow().sort_by("slot")
    )
    assert mixed_table["slot"].to_pylist() == list(range(len(sources)))
    for source, size in sizes.items():
        cumulative_counts = np.cumsum(mixed_table["source"].to_numpy() == source)
        lags = cumulative_counts * len(sources) - np.arange(1, len(sources) + 1) * size
        assert np.abs(lags).max() < len(sources)


def test_blocks_meet_deadlines_until_a_source_is_exhausted(spark):
    weights = {"web": 5, "books": 2, "code": 2, None: 1}
    mixed_df = mix_sources(make_corpus(spark), weights | {"absent": 3}, block_size=4)
    rows = sorted(mixed_df.collect(), key=lambda row: (row.slot, row.offset))
    assert [4 * row.slot + row.offset for row in rows] == list(range(len(rows)))
    assert len({row.doc_id for row in rows}) == len(rows)
    assert all(row.release <= row.slot < row.deadline for row in rows)
    lanes = [row.source if row.source in weights else None for row in rows]
    assert compute_max_lag(lanes[::4], weights) < 1
    assert Counter(lanes)["code"] == SOURCE_SIZES["code"]


def test_token_weighted_mixing_oversamples_small_sources(spark):
    weights = {"web": 0.9, "rare": 0.1}
    mixed_df = mix_sources(
        make_corpus(spark), weights, 50, block_size=20, size_col="tokens", max_epochs=4
    )
    token_counts = dict(mixed_df.groupBy("source").sum("tokens").collect())
    assert token_counts == pytest.approx({"web": 900, "rare": 100}, abs=8)
    assert set(count_rows(mixed_df.select("doc_id", "epoch")).values()) == {1}


def test_even_weights_downsample_only_the_largest_sources(spark):
    expected = {"web": 225, "books": 225, "code": 200, "rare": 7, None: 93}
    assert dict(even_weights(make_corpus(spark), 0.5).collect()) == expected
    assert (
        Counter(row.source for row in even_sample(make_corpus(spark), 0.5).collect())
        == expected
    )


def test_per_source_quotas_and_deadlines_hold_for_thousands_of_sources(spark, tmp_path):
    small_sources = dict.fromkeys([None, "", *(f"site {i}" for i in range(4998))], 20)
    rows = collect_mixture(spark, tmp_path, small_sources | {"hot": 50_000})
    quotas = small_sources | {"hot": 20_000}
    total_quota = 120_000
    block_counts = Counter()
    # The hot source gets one extra slot before the schedule reaches an exhausted small source.
    assert Counter(row.source for row in rows) == small_sources | {"hot": 20_001}
    assert len({row.doc_id for row in rows}) == total_quota + 1
    for slot, row in enumerate(rows):
        share = Fraction(quotas[row.source], total_quota)
        assert (row.slot, row.block, row.target_weight) == (
            slot,
            block_counts[row.source],
            float(share),
        )
        assert (row.release, row.deadline) == (
            row.block // share,
            ceil((row.block + 1) / share),
        )
        assert row.release <= slot < row.deadline
        block_counts[row.source] += 1


def test_balanced_corpus_is_not_downsampled(spark, tmp_path):
    sizes = {f"site {i}": 51 for i in range(20)}
    rows = collect_mixture(spark, tmp_path, sizes)
    assert Counter(row.source for row in rows) == sizes
    assert {row.target_weight for row in rows} == {0.05}


def test_even_sample_preserves_edge_case_rows_and_columns(spark):
    assert count_rows(even_sample(make_corpus(spark, EDGE_CASE_DOCS), 1)) == count_rows(
        (*row, *CONFLICTING_COLUMNS) for row in EDGE_CASE_DOCS
    )
    assert even_sample(make_corpus(spark, []), 0.8).count() == 0


def check_shards(rows, n_shards):
    shards = [[row for row in rows if row.shard == shard] for shard in range(n_shards)]
    assert sum(map(len, shards)) == len(rows)
    assert max(map(len, shards)) - min(map(len, shards)) <= 1
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard))) for shard in shards
    )
    return shards


def test_shards_are_stratified_by_source(spark, tiny_tasks):
    rows = assign_shards(make_corpus(spark), 7).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(DOCS)))
    for shard in check_shards(rows, 7):
        counts = Counter(row.source for row in shard)
        assert all(
            abs(counts[source] - size / 7) < 2.5
            for source, size in SOURCE_SIZES.items()
        )


def test_shard_assignments_depend_on_seed_not_partitioning(spark):
    def collect_assignments(docs_df, seed):
        return count_rows(
            assign_shards(docs_df, 5, seed=seed).select("doc_id", "shard", "slot")
        )

    baseline = collect_assignments(make_corpus(spark), 1)
    assert baseline == collect_assignments(
        make_corpus(spark, DOCS[::-1]).repartition(5), 1
    )
    assert baseline != collect_assignments(make_corpus(spark), 2)


def test_sharding_preserves_edge_case_rows_with_more_shards_than_rows(spark):
    sharded_df = assign_shards(make_corpus(spark, EDGE_CASE_DOCS), 50)
    rows = sharded_df.collect()
    check_shards(rows, 50)
    assert count_rows(row[:4] for row in rows) == count_rows(EDGE_CASE_DOCS)
    assert sorted(sharded_df.columns) == sorted(make_corpus(spark).columns)
    assert assign_shards(make_corpus(spark, []), 3).count() == 0


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(assign_shards(make_corpus(spark), 3), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    slots = [x for file in files for x in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(500))
