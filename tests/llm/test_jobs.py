"""Integration tests for the corpus jobs and pipeline on the sample tables, with injected nulls."""

import hashlib
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from quotemill.llm import jobs
from quotemill.llm.cluster import settle
from quotemill.llm.token_files import tokenizer_file
from tests.llm import brute_force
from tests.llm.corpora import make_df, make_edge_case_docs, count_rows


@pytest.fixture(scope="module")
def corpus_dir(sample_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    for name in ("labels.parquet", "benchmark.parquet"):
        (folder / name).symlink_to(Path(sample_dir, name).resolve())
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    edge_cases = pa.Table.from_pylist(
        [{"doc_id": -1}, {"doc_id": -2, "text": " \n"}], table.schema
    )
    pq.write_table(pa.concat_tables([table, edge_cases]), folder / "documents.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def docs(corpus_dir):
    table = pq.read_table(f"{corpus_dir}/documents.parquet", columns=["doc_id", "text"])
    return sorted(zip(*table.to_pydict().values()))


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def test_repeated_word_removal_matches_brute_force(spark, corpus_dir, docs):
    expected = [
        (*row, sha256(remaining))
        for *row, remaining in brute_force.remove_repeated_words(docs, 13)
    ]
    assert count_rows(jobs.repeated_word_removal(spark, corpus_dir)) == count_rows(
        expected
    )


def test_repeated_byte_removal_matches_brute_force(spark, corpus_dir, docs):
    cleaned = brute_force.without_repeated_bytes(docs, 400, keep_first=False)
    expected = [
        (doc_id, *sizes, len(spans), sha256(remaining))
        for doc_id, remaining, *sizes, spans in cleaned
    ]
    assert count_rows(jobs.repeated_byte_removal(spark, corpus_dir)) == count_rows(
        expected
    )


def test_benchmark_contamination_matches_brute_force(spark, corpus_dir, docs):
    items = list(
        zip(*pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pydict().values())
    )
    expected = [
        (*row, len(item_ids), sha256(",".join(item_ids).encode()), is_contaminated)
        for *row, item_ids, _, is_contaminated in brute_force.contamination(docs, items)
    ]
    assert count_rows(jobs.benchmark_contamination(spark, corpus_dir)) == count_rows(
        expected
    )


def test_token_round_trip_checksums_match_tokenizer_output(spark, corpus_dir, docs):
    tokenizer = Tokenizer.from_file(tokenizer_file(jobs.TOKENIZER))
    offset = 0
    expected = []
    for doc_id, text in docs:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert count_rows(jobs.token_round_trip(spark, corpus_dir)) == count_rows(expected)


def test_toxicity_classifier_is_accurate_on_held_out_documents(spark, corpus_dir, docs):
    scored = jobs.toxicity_scores(spark, corpus_dir).collect()
    table = pq.read_table(f"{corpus_dir}/labels.parquet").to_pydict()
    labels = dict(zip(table["doc_id"], table["toxic"]))
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in scored if row.held_out
    )
    assert len(scored) == len(docs) and all(0 <= row.score <= 1 for row in scored)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored
    )
    assert (
        confusion_matrix[1, 1] >= 4 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 30 * confusion_matrix[0, 1]
    )


def test_pipeline_outputs_clean_deduplicated_documents_in_balanced_shards(
    spark, corpus_dir, docs
):
    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    output_docs = [(row.doc_id, row.text) for row in rows]
    toxic = jobs.toxicity_scores(spark, corpus_dir).filter("predicted = 1").collect()
    contaminated = (
        jobs.benchmark_contamination(spark, corpus_dir).filter("contaminated").collect()
    )

    assert set(output_docs) < set(docs) and len(output_docs) > len(docs) / 2
    assert (
        toxic
        and contaminated
        and not {row.doc_id for row in toxic + contaminated} & dict(output_docs).keys()
    )
    assert all(
        is_canonical
        for *_, is_canonical in brute_force.find_near_duplicates(output_docs)
    )
    shard_sizes = Counter(row.shard for row in rows).values()
    assert (
        len(shard_sizes) == jobs.NUM_SHARDS and max(shard_sizes) - min(shard_sizes) <= 1
    )


@pytest.mark.parametrize(
    ("rows", "counts"),
    [(make_edge_case_docs(), [19, 11, 11, 11, 11]), ([], [0] * 5)],
    ids=["odd", "empty"],
)
def test_every_stage_handles_edge_cases_and_preserves_columns(
    spark, corpus_dir, rows, counts
):
    df = make_df(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())
    expected_columns = sorted(df.columns)
    for (_, stage), expected_count in zip(corpus_pipeline.STAGES, counts, strict=True):
        df = settle(stage(spark, df, corpus_dir))
        assert (sorted(df.columns), df.count()) == (expected_columns, expected_count)
