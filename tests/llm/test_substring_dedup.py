"""Tests for word-level substring deduplication against a brute-force reference."""

import pytest

from quotemill.llm.substring_dedup import (
    remove_repeated_passages,
    find_repeated_passages,
)
from tests.llm.brute_force import remove_repeated_words, split_words
from tests.llm.corpora import (
    apply_random_edits,
    make_df,
    make_edge_case_docs,
    deduplicate_by_id,
    generate_text,
    count_rows,
)


def run_substring_dedup(spark, docs, k, **options):
    rows = remove_repeated_passages(make_df(spark, docs), k, **options).collect()
    actual = [
        (x.doc_id, x.n_words, x.n_removed, b" ".join(split_words(x.text))) for x in rows
    ]
    assert count_rows(actual) == count_rows(remove_repeated_words(docs, k))
    return rows


def test_handles_near_duplicates_shared_passages_and_edge_cases(spark):
    base_text = generate_text(1, 200)
    passage = generate_text(2, 55)
    docs = [(i, apply_random_edits(base_text, i, i % 7)) for i in range(25)]
    docs += [
        (100 + x, f"{generate_text(x + 10, 20)} {passage}\n{generate_text(x + 50, x)}")
        for x in range(25)
    ]
    docs += [
        (200, generate_text(2, 12)),
        (201, generate_text(2, 13)),
        (202, f"{generate_text(3, 30)} " * 3),
        *make_edge_case_docs(),
    ]
    rows = run_substring_dedup(spark, docs, 13)

    words = {doc_id: split_words(text) for doc_id, text in deduplicate_by_id(docs)}
    for row in rows:
        for start, end, source_id, source_start in row.spans:
            assert source_id < row.doc_id
            assert (
                words[row.doc_id][start:end]
                == words[source_id][source_start : source_start + end - start]
            )
    unchanged_docs = {(row.doc_id, row.text) for row in rows if not row.n_removed}
    assert {(1001, None), (1003, ""), docs[50], docs[52]} <= unchanged_docs <= set(docs)


@pytest.mark.parametrize("k", [1, 4])
def test_handles_graph_with_many_branches_and_cycles(spark, tiny_tasks, k):
    docs = [(i * 37 % 101, generate_text(i, i, vocabulary=4)) for i in range(60)]
    run_substring_dedup(
        spark, [*docs, (-1, "ka0 " * 50), (500, "ka0 " * 70)], k, block_bytes=500
    )


def test_unitigs_end_where_documents_diverge(spark):
    docs = [(1, "a b c d e f g h i j"), (2, "x b c d e f g h y"), (3, "a b c d e z")]
    unitigs_df = find_repeated_passages(make_df(spark, docs), 3)
    assert sorted(map(tuple, unitigs_df.collect())) == [
        (1, 0, 3, 1),
        (1, 1, 4, 2),
        (1, 3, 5, 1),
    ]


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    # A Thue-Morse sequence and its complement collide under polynomial hashes modulo a power of two.
    texts = [
        " ".join("ab"[(x.bit_count() + flip) % 2] for x in range(2048))
        for flip in (0, 1)
    ]
    rows = run_substring_dedup(
        spark, [(1, texts[0]), (2, texts[1]), (3, texts[0])], 2048
    )
    assert sorted(row.n_removed for row in rows) == [0, 0, 2048]


def test_empty_input_returns_no_rows(spark):
    assert run_substring_dedup(spark, [], 13) == []
