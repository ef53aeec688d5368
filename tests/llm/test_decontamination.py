"""Tests for benchmark decontamination, validated against a brute-force search."""

import pytest

from quotemill.llm.decontamination import (
    ContaminationConfig,
    remove_benchmark_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.brute_force import contamination
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_df,
    make_edge_case_docs,
    generate_text,
    count_rows,
)

BENCHMARK_ITEMS = [
    (2, generate_text(1, 40)),
    (10, generate_text(1, 20)),
    (10, generate_text(1, 20)),
    (3, "Short, item!"),
    (4, None),
    (5, " ?! "),
    (None, generate_text(2, 13)),
    (6, generate_text(900, 30)),
]
DOCS = [
    (1, f"{generate_text(5, 30)} {generate_text(1, 40)} {generate_text(6, 30)}"),
    (2, generate_text(1, 40).replace(" ", " -_\n").replace("ka", "KA")),
    (3, f"{generate_text(1, 13)} {generate_text(7, 247)}"),
    (4, f"{generate_text(1, 13)} {generate_text(7, 248)}"),
    (5, generate_text(1, 12)),
    (6, "A short item; SHORT ITEM, but no shorter item."),
    (7, "short"),
    (8, "item"),
    (9, generate_text(2, 13)),
    (10, generate_text(1, 13).replace("ñ", "Ñ").replace("語", "")),
]


def collect_contamination(spark, docs, benchmark_items, config=ContaminationConfig()):
    benchmark = make_df(spark, benchmark_items).withColumnRenamed("doc_id", "item_id")
    result_df = find_contamination(make_df(spark, docs), benchmark, config)
    return count_rows(
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            tuple(row.item_ids),
            tuple(row.spans),
            row.contaminated,
        )
        for row in result_df.drop("text").collect()
    )


@pytest.fixture
def benchmark(spark):
    return make_df(spark, BENCHMARK_ITEMS).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize(
    "rule", [ContaminationConfig(), ContaminationConfig(broadcast_bytes=500)]
)
def test_matches_brute_force_on_typical_and_edge_case_rows(spark, rule):
    docs = DOCS + make_edge_case_docs()
    assert collect_contamination(spark, docs, BENCHMARK_ITEMS, rule) == count_rows(
        contamination(docs, BENCHMARK_ITEMS)
    )


def test_hash_collision_is_not_a_match(spark):
    # A Thue-Morse sequence and its complement collide under polynomial hashes modulo a power of two.
    docs = [
        (n, " ".join("ab"[(x.bit_count() + n) % 2] for x in range(2048)))
        for n in (0, 1)
    ]
    actual = collect_contamination(
        spark, docs, docs[:1], ContaminationConfig(window_words=2048)
    )
    assert {doc_id: n_hit for doc_id, _, n_hit, *_ in actual} == {0: 2048, 1: 0}


def test_drops_contaminated_documents_and_leaves_others_unchanged(spark, benchmark):
    clean_df = drop_contaminated(make_df(spark, [*DOCS, (None, None)]), benchmark)
    expected = [doc for doc in DOCS if doc[0] in (4, 5, 7, 8, 10)] + [(None, None)]
    assert count_rows(clean_df) == count_rows(
        (*doc, *CONFLICTING_COLUMNS) for doc in expected
    )


def test_removes_only_matched_spans(spark, benchmark):
    clean_df = remove_benchmark_spans(make_df(spark, [*DOCS, (11, None)]), benchmark)
    text_by_id = dict(clean_df.select("doc_id", "text").collect())
    assert clean_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert text_by_id[1] == f"{generate_text(5, 30)}  {generate_text(6, 30)}"
    assert [text_by_id[x] for x in (6, 7, 9, 11)] == [
        "A , but no shorter item.",
        "short",
        "",
        None,
    ]


def test_handles_empty_tables(spark):
    assert collect_contamination(spark, DOCS, []) == count_rows(contamination(DOCS, []))
    assert not collect_contamination(spark, [], BENCHMARK_ITEMS)
