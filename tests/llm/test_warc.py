"""Tests for WARC payload deduplication, round trips and revisit record resolution."""

import gzip
import hashlib
import io
from base64 import b32encode

import pyarrow as pa
import pytest

from quotemill.llm.warc import (
    deduplicate_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from quotemill.llm.warc_format import parse_records
from tests.llm.corpora import make_df, make_edge_case_docs, count_rows

# Synthetic pages and URLs, including adversarial parser inputs.
HTML_WITH_WARC_HEADER = "<p>é</p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
PAGES = [
    (x, f"https://example.org/{x}", HTML_WITH_WARC_HEADER if x % 2 else f"<p>{x}</p>")
    for x in range(120)
]
PAGES += [(200, None, None), (201, "https://example.org/ä b\r\nWARC-Type: request", "")]

# Synthetic third-party archive: uncompressed WARC/1.0 with a folded header.
THIRD_PARTY_WARC = b"".join(
    b"WARC/1.0\r\nwarc-type: %s\r\nWARC-Target-URI:\r\n http://example.org/%d\r\n"
    b"WARC-Date: 2020-01-0%dT00:00:00Z\r\nContent-Type: application/http\r\n"
    b"Content-Length: 25\r\n\r\nHTTP/1.0 404 Lost\r\n\r\ngone\r\n\r\n"
    % (record_type, day, day)
    for day, record_type in enumerate([b"request", b"response", b"response"], 1)
)


def round_trip(spark, output_dir, pages, **options):
    pages_df = make_df(
        spark, pages, page_id=pa.int64(), url=pa.string(), html=pa.string()
    )
    write_archives(pages_df, str(output_dir), **options)
    return resolve_revisits(read_archives(spark, str(output_dir))).collect()


def test_duplicates_become_revisits_of_last_capture(spark, tmp_path, tiny_tasks):
    records = {
        x.page_id: x for x in round_trip(spark, tmp_path / "a b", PAGES, keep_last=True)
    }
    last_id_by_html = {html or "": page_id for page_id, _, html in PAGES}
    assert len(records) == len(PAGES)
    for page_id, _, html in PAGES:
        record = records[page_id]
        payload = (html or "").encode()
        original_id = last_id_by_html[html or ""]
        assert (record.payload, record.payload_bytes) == (payload, len(payload))
        assert (
            record.payload_digest == b32encode(hashlib.sha1(payload).digest()).decode()
        )
        if page_id == original_id:
            assert (record.record_type, record.original) == ("response", None)
        else:
            assert (record.record_type, record.original.page_id) == (
                "revisit",
                original_id,
            )
            assert (
                record.refers_to
                == record.original.record_id
                == records[original_id].record_id
            )
    assert records[200].url == "about:blank"
    assert (
        records[201].url == "https://example.org/%C3%A4%20b%0D%0AWARC-Type:%20request"
    )
    warc_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.rglob("*.warc.gz")
    )
    assert warc_bytes.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
    assert warc_bytes.count(HTML_WITH_WARC_HEADER.encode()) == 1


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    records = round_trip(spark, tmp_path, PAGES, min_bytes=1)
    revisits = {
        x.page_id: x.original.page_id for x in records if x.record_type == "revisit"
    }
    assert revisits == dict.fromkeys(range(3, 120, 2), 1)


def test_edge_case_rows_round_trip_with_unique_record_ids(spark, tmp_path):
    records = round_trip(
        spark, tmp_path, [(x, None, text) for x, text in make_edge_case_docs()]
    )
    expected = [
        (page_id, (text or "").encode()) for page_id, text in make_edge_case_docs()
    ]
    assert count_rows((x.page_id, bytes(x.payload)) for x in records) == count_rows(
        expected
    )
    assert len({record.record_id for record in records}) == len(records)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert round_trip(spark, tmp_path, []) == []


def test_deduplicating_third_party_archives_preserves_dates_and_http_headers(
    spark, tmp_path
):
    (tmp_path / "old.warc").write_bytes(THIRD_PARTY_WARC)
    deduplicate_archives(spark, str(tmp_path), str(tmp_path / "new"))
    records_df = resolve_revisits(read_archives(spark, str(tmp_path / "new")))
    captures = records_df.select("record_type", "url", "date", "http_head").collect()
    assert sorted(map(tuple, captures)) == [
        (
            "response",
            "http://example.org/2",
            "2020-01-02T00:00:00Z",
            b"HTTP/1.0 404 Lost",
        ),
        (
            "revisit",
            "http://example.org/3",
            "2020-01-03T00:00:00Z",
            b"HTTP/1.0 404 Lost",
        ),
    ]
    (unresolved_revisit,) = resolve_revisits(
        records_df.filter("record_type = 'revisit'")
    ).collect()
    assert (unresolved_revisit.original, unresolved_revisit.payload) == (None, None)


@pytest.mark.parametrize(
    "damaged",
    [THIRD_PARTY_WARC[:-6], THIRD_PARTY_WARC[:40], b"junk\r\n" + THIRD_PARTY_WARC],
)
def test_rejects_corrupt_archives(damaged):
    with pytest.raises(ValueError):
        list(parse_records(io.BytesIO(damaged)))
