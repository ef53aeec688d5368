"""Tests for MinHash deduplication, validated against all-pairs Jaccard similarity."""

import numpy as np

from quotemill.llm.minhash import MinHash, drop_near_duplicates, near_duplicate_groups
from tests.llm.brute_force import find_near_duplicates
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    apply_random_edits,
    make_df,
    make_edge_case_docs,
    generate_text,
    count_rows,
)


def collect_component_ids(spark, docs, minhash=MinHash()):
    rows = near_duplicate_groups(make_df(spark, docs), minhash).collect()
    assert count_rows(rows) == count_rows(find_near_duplicates(docs))
    return {row.doc_id: row.component_id for row in rows}


def test_signatures_estimate_jaccard_similarity():
    words = generate_text(1, 404, vocabulary=10**9).split()
    minhash = MinHash(bands=500)
    texts = [" ".join(part).encode() for part in (words[:354], words[50:])]
    signature_a, signature_b = minhash.signatures(*minhash.shingle_sets(texts))
    assert abs(np.mean(signature_a == signature_b) - 0.75) < 0.03


def test_handles_duplicates_transitive_matches_threshold_and_edge_cases(spark):
    words = generate_text(1, 104, 10**9).split()
    chain_words = generate_text(2, 400, 10**9).split()
    docs = [(1, " ".join(words)), (2, " ".join(words[:79])), (3, " ".join(words[26:]))]
    docs += [(50 - x, " ".join(chain_words[10 * x : 10 * x + 100])) for x in range(30)]
    docs += [(100 + x, generate_text(3, 50).replace("k", "K", x)) for x in range(20)]
    components = collect_component_ids(spark, docs + make_edge_case_docs())
    assert [components[x] for x in (2, 3, 50, 119, 1002, 1006)] == [
        1,
        3,
        21,
        100,
        1002,
        1005,
    ]


def test_finds_all_near_duplicates_in_skewed_buckets(spark, tiny_tasks):
    base_text = generate_text(1, 150)
    shared_prefix = generate_text(2, 100)
    docs = [
        (x * 7 % 151, apply_random_edits(base_text, x, 2 + x % 3)) for x in range(150)
    ]
    docs += [
        (900 - x, f"{shared_prefix} {generate_text(x + 10, 10 + x)}")
        for x in range(120)
    ]
    docs += [(901 + x, apply_random_edits(docs[-1 - x][1], x, 2)) for x in range(10)]
    collect_component_ids(spark, docs, MinHash(chunk_rows=24))


def test_keeps_one_row_per_group_with_all_columns(spark):
    text = generate_text(1, 60)
    docs = [(2, text), (1, text), (1, text), (3, "a"), (3, "b"), (4, None)] + 2 * [
        (None, text)
    ]
    expected = [(1, text), (3, "b"), (4, None), (None, text), (None, text)]
    assert count_rows(drop_near_duplicates(make_df(spark, docs))) == count_rows(
        (*doc, *CONFLICTING_COLUMNS) for doc in expected
    )


def test_handles_empty_table(spark):
    assert collect_component_ids(spark, []) == {}
