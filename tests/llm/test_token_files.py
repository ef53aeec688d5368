"""Tests that token IDs match the reference tokenizer and round-trip through token files."""

import io
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotemill.llm.encoding import Encoder
from quotemill.llm.token_files import read_tokens, tokenizer_file, write_tokens
from quotemill.llm.token_format import Layout, TokenReader, TokenWriter
from quotemill.session import setting
from tests.llm.corpora import make_df, make_edge_case_docs, generate_text

TEXT_FRAGMENTS = [
    *"ab Z9.,'-é語\n\t\x00\x1c\x85\xa0 ",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=4
)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer_json = Path(tokenizer_file(name)).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(database=None, deadline=None, max_examples=500)
    @given(TEXTS)
    def assert_same_ids(texts):
        ids, offsets = encoder.encode([text.encode() for text in texts])
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_same_ids()


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("id_bits", [5, 16, 17, 32])
@pytest.mark.parametrize("count", [0, 100, 333])
def test_range_reads_return_written_ids(plane_bits, id_bits, count):
    ids = np.random.default_rng(1).integers(0, 2**id_bits, count, np.uint32)
    stream = io.BytesIO()
    writer = TokenWriter(stream, Layout(50, id_bits, plane_bits))
    for batch in np.array_split(ids, 3):
        writer.append(batch)
    writer.finish()
    reader = TokenReader(stream)
    for start, end in [(0, count), (count // 3, count // 2), (count, count)]:
        assert reader.read(start, end - start).tolist() == ids[start:end].tolist()
    with pytest.raises(IndexError):
        reader.read(count, 1)
    with pytest.raises(ValueError, match="not a whole one"):
        TokenReader(io.BytesIO(stream.getvalue()[:-1]))


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_regular_and_edge_case_documents_round_trip_in_order(
    spark, tmp_path, plane_bits
):
    docs = [
        (i * 37 % 101, generate_text(i, i)) for i in range(100)
    ] + make_edge_case_docs()
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    output_dir = tmp_path / "two words"
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        write_tokens(
            make_df(spark, docs),
            str(output_dir),
            tokenizer_path,
            0,
            chunk_ids=999,
            plane_bits=plane_bits,
        )

    docs.sort(
        key=lambda doc: (doc[0] is not None, doc[0] or 0, (doc[1] or "").encode())
    )
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch_fast(
        [text or "" for _, text in docs]
    )
    ids = [[*encoding.ids, 0] for encoding in encodings]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (doc[0], start, len(token_ids), token_ids)
        for doc, start, token_ids in zip(docs, starts, ids)
    ]
    actual_table = read_tokens(spark, str(output_dir)).toArrow().sort_by("start")
    assert [tuple(row.values()) for row in actual_table.to_pylist()] == expected

    readers = [
        TokenReader(io.BytesIO(x.read_bytes()))
        for x in sorted(output_dir.glob("*.tokens"))
    ]
    assert len(readers) > 1
    token_stream = np.concatenate([reader.read(0, reader.n_ids) for reader in readers])
    assert np.array_equal(token_stream, np.concatenate(ids))
    (packed_row,) = read_tokens(
        spark, str(output_dir), where=F.col("doc_id") == 37, packed=True
    ).collect()
    assert (*packed_row[:3], np.frombuffer(packed_row.ids, "<u4").tolist()) in expected


def test_writes_empty_input_and_rejects_existing_output(spark, tmp_path):
    args = make_df(spark, []), str(tmp_path), tokenizer_file("byte_bpe_50k.json"), 0
    write_tokens(*args)
    assert read_tokens(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_tokens(*args)
