"""Tests for the subword toxicity classifier on unseen documents, misspellings and edge cases."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quotemill.llm import toxicity
from quotemill.llm.subword_model import fit
from quotemill.llm.toxicity import drop_toxic, toxicity_score, train_toxicity
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_df,
    make_edge_case_docs,
    generate_text,
    count_rows,
)

# Synthetic insults used as toxic examples.
INSULTS = ["grumblewort", "snarfblatter", "dunderquib"]
MISSPELT = ["GRUMBLEWORT", "grumblew0rt", "snarfblater", "dunderquibs"]
DOCS = [
    (
        x,
        generate_text(x, 40)
        + (f" {INSULTS[x % 3]}, {INSULTS[x % 2]}!" if x % 4 == 0 else ""),
    )
    for x in range(400)
]
LABELS = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in DOCS]


def train_model(spark, docs, labels, **options):
    labels = make_df(spark, labels, doc_id=pa.int64(), toxic=pa.int32())
    return train_toxicity(make_df(spark, docs), labels, **options)


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (1001, 0),
        (1003, 0),
        (1005, None),
        (1010, 0),
        (1010, 0),
        (None, 1),
        (5000, 1),
    ]
    return train_model(spark, DOCS + make_edge_case_docs(), LABELS + edge_case_labels)


@pytest.mark.parametrize("word", INSULTS + MISSPELT)
def test_detects_insults_and_misspelled_variants_in_unseen_text(model, word):
    clean_text = generate_text(777, 15)
    toxic_score, clean_score = model.scores(
        [f"{clean_text} {word}".encode(), clean_text.encode()]
    )
    assert clean_score < 0.1 and toxic_score > 0.9


def test_learns_embeddings_for_all_clean_and_toxic_subwords():
    # Each word yields six character n-grams: three 3-grams, two 4-grams and one 5-gram.
    model = fit([b"abc", b"xyz"] * 20, np.array([0, 1] * 20))
    assert len(model.subwords) == 12 and model.vectors.any(axis=1).all()
    clean_score, unknown_score, toxic_score = model.scores([b"abc", b"klm", b"xyz"])
    assert clean_score < unknown_score < toxic_score


def test_projected_model_returns_same_scores(model):
    texts = [text.encode() for _, text in DOCS[:8]]
    assert model.projected().scores(texts).tolist() == model.scores(texts).tolist()


def test_long_text_score_is_independent_of_insult_position(model):
    clean_text = generate_text(1, 50_000)
    toxic_text = " ".join(INSULTS * 1000)
    prefix_score, suffix_score = model.scores(
        [f"{toxic_text} {clean_text}".encode(), f"{clean_text} {toxic_text}".encode()]
    )
    assert prefix_score == pytest.approx(suffix_score) and suffix_score > 0.5


def test_drops_toxic_rows_and_preserves_edge_case_rows(spark, model):
    filtered_df = drop_toxic(
        make_df(spark, [*make_edge_case_docs(), (1, INSULTS[0]), (None, INSULTS[1])]),
        model,
    )
    assert count_rows(filtered_df) == count_rows(
        (*doc, *CONFLICTING_COLUMNS) for doc in make_edge_case_docs()
    )


def test_texts_without_words_get_same_low_score(spark, model):
    docs_df = make_df(spark, [(1, None), (2, ""), (3, " ?! ")])
    (score,) = {
        x
        for (x,) in docs_df.select(
            toxicity_score(spark, model, F.col("text"))
        ).collect()
    }
    assert 0 < score < 0.5


def test_training_sample_respects_example_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "fit", lambda texts, labels, training: (texts, labels)
    )
    _, labels = train_model(spark, DOCS, LABELS, max_examples=30)
    assert (len(labels), labels.sum()) == (30, 10)
    texts, _ = train_model(spark, DOCS, LABELS, max_bytes=5000)
    assert 4000 < sum(map(len, texts)) <= 5000


def test_training_and_filtering_handle_empty_input(spark, model):
    assert train_model(spark, [], []).scores([b"", INSULTS[0].encode()]).max() < 0.5
    assert drop_toxic(make_df(spark, []), model).count() == 0
