"""Tests that compare the corpus jobs with their DuckDB cross-check queries."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quotemill.llm import jobs
from quotemill.llm.cross_checks import build_cross_check_query
from tests.comparing import assert_same_rows

# Synthetic values to append to the sample tables, keyed by (table, ID column, value column).
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\x0b\n",
    "Émile ZOLA",
    "Émile\x0bzola",
    "émile zola",
    "no\xa0break",
]
EDGE_CASE_VALUES = {
    ("documents", "doc_id", "text"): EDGE_CASE_TEXTS,
    ("benchmark", "item_id", "text"): [None, "", "?!", "Zola", "Émile, Zola!"],
    ("pages", "page_id", "html"): EDGE_CASE_TEXTS,
    ("embeddings", "vec_id", "embedding"): [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("inf")],
        [1, 2],
    ],
}


@pytest.fixture(scope="module")
def corpus_dir(sample_dir, tmp_path_factory):
    """Copy the sample tables, adding each edge case and a few existing values twice with new IDs."""
    folder = tmp_path_factory.mktemp("corpus")
    for (name, id_col, value_col), edge_cases in EDGE_CASE_VALUES.items():
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        values = 2 * (edge_cases + table[value_col][:5].to_pylist())
        extra_rows = [
            {id_col: 10**9 + i, value_col: value} for i, value in enumerate(values)
        ]
        table = pa.concat_tables(
            [table, pa.Table.from_pylist(extra_rows, table.schema)]
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return folder


@pytest.mark.parametrize(
    "job",
    [
        jobs.benchmark_contamination,
        jobs.embedding_duplicates,
        jobs.near_duplicates,
        jobs.repeated_word_removal,
        jobs.warc_round_trip,
    ],
)
def test_job_matches_cross_check_query(spark, corpus_dir, job):
    with duckdb.connect() as connection:
        for path in corpus_dir.iterdir():
            connection.read_parquet(str(path)).to_view(path.stem)
        expected = connection.sql(build_cross_check_query(job)).to_arrow_table()
    assert_same_rows(job(spark, str(corpus_dir)).toArrow(), expected)
