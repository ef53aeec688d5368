"""Tests for byte-level deduplication and suffix sorting against brute-force references."""

from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm.suffix_dedup import remove_repeated_bytes
from quotemill.llm.suffix_order import (
    anchored_runs,
    longest_previous_factors,
    sorted_suffixes,
)
from tests.llm.brute_force import without_repeated_bytes
from tests.llm.corpora import (
    apply_random_edits,
    make_df,
    make_edge_case_docs,
    generate_text,
    count_rows,
)


def run_suffix_dedup(spark, docs, min_length, keep_first, **options):
    rows = remove_repeated_bytes(
        make_df(spark, docs), min_length, keep_first=keep_first, **options
    )
    rows = rows.collect()
    actual = [
        (x.doc_id, bytes(x.kept or b""), x.n_bytes, x.n_removed, tuple(x.spans))
        for x in rows
    ]
    assert count_rows(actual) == count_rows(
        without_repeated_bytes(docs, min_length, keep_first)
    )
    return {row.doc_id: row for row in rows}


@settings(database=None, deadline=None)
@given(st.text("ab", min_size=1, max_size=40))
def test_longest_previous_factors_match_brute_force(text):
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    lcp = [
        len(commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    factors, match_ranks = longest_previous_factors(
        np.array(suffix_array), np.array([*lcp, 0])
    )
    for start, factor, rank in zip(suffix_array, factors, match_ranks):
        match_lengths = [
            len(commonprefix([text[start:], text[prev_start:]]))
            for prev_start in range(start)
        ]
        assert factor == max(match_lengths, default=0)
        assert not factor or match_lengths[suffix_array[rank]] == factor


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.text("\0ab", min_size=6, max_size=6)),
        min_size=1,
    )
)
def test_induced_sort_returns_sorted_suffixes_and_lcp_array(rows):
    matrix = np.array([list(text.encode()) for _, text in rows], np.uint8)
    for column, order, lcp in sorted_suffixes(
        matrix, np.array([x for x, _ in rows]), 3
    ):
        suffixes = [(rows[row][0], rows[row][1][column:]) for row in order]
        assert suffixes == sorted(suffixes)
        expected_lcp = [
            len(commonprefix([a[1], b[1]])) * (a[0] == b[0])
            for a, b in pairwise(suffixes)
        ]
        assert lcp.tolist() == [*expected_lcp, 0]


@settings(database=None, deadline=None)
@given(
    st.lists(st.text("ab", min_size=1).map(str.encode), min_size=1), st.integers(1, 5)
)
def test_every_suffix_has_one_content_defined_anchor(texts, n_candidates):
    anchors, starts = {}, []
    for text_idx, run_start, run_length, anchor_offset in zip(
        *anchored_runs(texts, 5, n_candidates)
    ):
        for start in range(run_start, run_start + run_length):
            distance = run_start + anchor_offset - start
            assert (
                anchors.setdefault(texts[text_idx][start : start + 5], distance)
                == distance
            )
            starts.append((text_idx, start))
    assert starts == [
        (x, start) for x, text in enumerate(texts) for start in range(len(text) - 4)
    ]


@pytest.mark.parametrize("keep_first", [True, False])
def test_handles_near_duplicates_shared_passages_and_min_length_boundary(
    spark, keep_first
):
    base_text = generate_text(1, 400)
    passage = generate_text(2, 70)
    ascii_text = "".join(char for char in generate_text(3, 100) if char.isascii())
    docs = [(i, apply_random_edits(base_text, i, i % 7)) for i in range(15)]
    docs += [
        (100 + x, f"{generate_text(x + 10, 50)} {passage}\n{generate_text(x + 50, x)}")
        for x in range(15)
    ]
    docs += [
        (200, ascii_text),
        (201, f"<{ascii_text[5:404]}>"),
        (202, f"[{ascii_text[450:850]}]"),
    ]
    docs += [(203, "=" * 1500), (204, f"{generate_text(4, 60)} " * 2)]
    docs += [(205, ascii_text[:200]), (206, ascii_text[200:400])]
    rows_by_id = run_suffix_dedup(spark, docs, 400, keep_first)
    assert [rows_by_id[x].n_removed for x in (201, 202, 205, 206)] == [0, 400, 0, 0]
    assert rows_by_id[200].n_removed == (0 if keep_first else 400)


def test_handles_edge_case_rows(spark):
    rows_by_id = run_suffix_dedup(spark, make_edge_case_docs(), 400, keep_first=False)
    assert rows_by_id[1001].kept is None and rows_by_id[1003].kept == b""


@pytest.mark.parametrize("keep_first", [True, False])
def test_oversized_buckets_are_split_without_losing_matches(
    spark, tiny_tasks, keep_first
):
    docs = [(i * 37 % 101, generate_text(i, i, vocabulary=3)) for i in range(60)]
    run_suffix_dedup(spark, docs, 24, keep_first, segments_per_sort=30)


def test_empty_input_returns_no_rows(spark):
    assert run_suffix_dedup(spark, [], 400, keep_first=True) == {}
