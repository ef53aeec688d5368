"""Detect and remove benchmark contamination in training documents.

The benchmark's normalised n-grams are broadcast as a set of hashes. Each document's n-grams are
looked up map-side, so the corpus is never shuffled. Hash matches are verified by comparing the
actual words, which rules out collisions.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.arrays import (
    merge_spans,
    segment_ids,
    concat_ranges,
    iter_text_batches,
    remove_spans,
)
from quotemill.llm.cluster import settle, ship_package
from quotemill.llm.rows import unpack_rows
from quotemill.llm.words import ALPHANUMERIC, Fingerprints, Words

_MATCH_SCHEMA = (
    "struct<n_words: bigint, n_hit: bigint, item_ids: array<string>, "
    "spans: array<struct<start: bigint, end: bigint>>, remainder: binary>"
)
_MATCH_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "remainder": pa.binary(),
    }
)

BenchmarkItem = tuple[str | None, bytes]


@dataclass(frozen=True)
class ContaminationConfig:
    """Contamination thresholds and the benchmark broadcast size limit.

    An n-gram is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    A document is contaminated if it has a match and matches cover at least ``min_share`` of its
    words. A benchmark with more than ``broadcast_bytes`` of text is split into chunks, each of
    which requires one scan of the corpus.
    """

    window_words: int = 13
    min_share: float = 0.05
    broadcast_bytes: int = 32 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    *,
    text_col: str = "text"
) -> DataFrame:
    """Annotate each row with its n-gram overlap with ``benchmark`` (``item_id`` and ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters; only A to Z are lowercased.
    The added columns are ``n_words``, ``n_hit`` (words covered by a match), ``item_ids`` (sorted as
    strings), ``spans`` (half-open word ranges) and ``contaminated``. They replace existing columns
    with the same names; all other columns pass through.

    Each row is evaluated independently on its full text, so null ids and duplicate rows have no
    effect. Null and empty texts have no words. Items that share an id are listed once; items with
    a null id still match but are not listed. An empty benchmark produces no matches.
    """
    matches_df = _with_contamination(docs, benchmark, config, text_col).select(
        "row", "found.*", "contaminated"
    )
    return unpack_rows(
        matches_df, "n_words", "n_hit", "item_ids", "spans", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    *,
    text_col: str = "text"
) -> DataFrame:
    """Drop the rows that `find_contamination` flags and return the rest unchanged."""
    return (
        _with_contamination(docs, benchmark, config, text_col)
        .filter("NOT contaminated")
        .select("row.*")
    )


def remove_benchmark_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    *,
    text_col: str = "text"
) -> DataFrame:
    """Remove the spans that `find_contamination` reports, preserving all rows and other content."""
    remainder = F.coalesce(
        F.col("found.remainder").cast("string"), F.col("row")[text_col]
    )
    row = F.col("row").withField(text_col, remainder)
    return (
        _with_contamination(docs, benchmark, config, text_col)
        .select(row.alias("row"))
        .select("row.*")
    )


class _NgramIndex:
    """Sorted benchmark n-gram hashes, with a bitmap prefilter that rejects most non-matches."""

    def __init__(self, items: Sequence[BenchmarkItem], window_words: int):
        self._item_ids = [item_id for item_id, _ in items]
        self._words = words = Words([text for _, text in items], ALPHANUMERIC)
        self._widths = np.minimum(words.counts, window_words)
        counts = np.where(self._widths > 0, words.counts - self._widths + 1, 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        item_indices = segment_ids(counts)
        hashes = Fingerprints(words).of(starts, self._widths[item_indices])
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._firsts = starts[order]
        self._owners = item_indices[order]
        self._bitmap = np.zeros(16 << len(hashes).bit_length(), bool)
        self._bitmap[self._cells(hashes)] = True

    def hits(self, words: Words) -> Iterator[tuple[int, int, set[str | None]]]:
        """Yield the start index, width and item ids of each indexed n-gram found in ``words``."""
        fingerprints = Fingerprints(words)
        ids_by_phrase = {}
        for width in np.unique(self._widths[self._widths > 0]).tolist():
            starts, _ = words.windows(width)
            hashes = fingerprints.of(starts, width)
            is_candidate = self._bitmap[self._cells(hashes)]
            low = self._hashes.searchsorted(hashes[is_candidate], "left")
            high = self._hashes.searchsorted(hashes[is_candidate], "right")
            for start, *bounds in np.stack([starts[is_candidate], low, high], 1)[
                low < high
            ].tolist():
                phrase = words.phrase(start, width)
                if phrase not in ids_by_phrase:
                    ids_by_phrase[phrase] = self._items_with(phrase, slice(*bounds))
                if ids_by_phrase[phrase]:
                    yield start, width, ids_by_phrase[phrase]

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._bitmap) - 1)

    def _items_with(self, phrase: bytes, entries: slice) -> set[str | None]:
        return {
            self._item_ids[item_idx]
            for start, item_idx in zip(self._firsts[entries], self._owners[entries])
            if self._words.phrase(start, self._widths[item_idx]) == phrase
        }


def _with_contamination(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig, text_col: str
) -> DataFrame:
    ship_package(docs.sparkSession)
    df = docs.select(
        F.struct("*").alias("row"), F.lit(None).cast(_MATCH_SCHEMA).alias("found")
    )
    for chunk_idx, items in enumerate(
        _split_benchmark(benchmark, config.broadcast_bytes)
    ):
        # Materialise earlier results so that no task needs two benchmark chunks at once.
        df = settle(df) if chunk_idx else df
        ngram_index = _NgramIndex(items, config.window_words)
        df = df.withColumn(
            "found", _match_column(docs.sparkSession, ngram_index, text_col)
        )
    min_share = Fraction(config.min_share).limit_denominator(10**6)
    n_hit = F.col("found.n_hit")
    n_words = F.col("found.n_words")
    meets_threshold = n_hit * min_share.denominator >= n_words * min_share.numerator
    return df.withColumn("contaminated", (n_hit > 0) & meets_threshold)


def _split_benchmark(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[list[BenchmarkItem]]:
    """Yield at least one chunk of items. Only a single-item chunk can exceed ``max_bytes``."""
    items_df = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("binary")
    )
    chunk, chunk_bytes = [], 0
    for item_id, text in items_df.dropna(subset="text").toLocalIterator():
        if chunk and chunk_bytes + len(text) > max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append((item_id, bytes(text)))
        chunk_bytes += len(text) + 1
    yield chunk


def _match_column(
    spark: SparkSession, ngram_index: _NgramIndex, text_col: str
) -> Column:
    broadcast_index = spark.sparkContext.broadcast(ngram_index)

    def match_texts(texts: pa.Array, previous_matches: pa.Array) -> pa.Array:
        matches = []
        for batch in iter_text_batches(texts):
            matches += _scan_texts(
                broadcast_index.value,
                batch,
                previous_matches.slice(len(matches), len(batch)).to_pylist(),
            )
        return pa.array(matches, _MATCH_ARROW_TYPE)

    return F.arrow_udf(match_texts, _MATCH_SCHEMA)(
        F.col("row")[text_col].cast("binary"), "found"
    )


def _scan_texts(
    ngram_index: _NgramIndex,
    texts: list[bytes | None],
    previous_matches: list[dict | None],
) -> list[dict]:
    words = Words(texts, ALPHANUMERIC)
    previous_matches = [
        match or {"spans": [], "item_ids": []} for match in previous_matches
    ]
    spans = [
        [(span["start"], span["end"]) for span in match["spans"]]
        for match in previous_matches
    ]
    item_ids_by_row = [set(match["item_ids"]) for match in previous_matches]
    for word_idx, width, item_ids in ngram_index.hits(words):
        row = words.offsets.searchsorted(word_idx, "right") - 1
        start = word_idx - words.offsets[row]
        spans[row].append((start, start + width))
        item_ids_by_row[row] |= item_ids

    matches = [
        {"n_words": n, "n_hit": 0, "item_ids": [], "spans": []}
        for n in words.counts.tolist()
    ]
    for row in (row for row, row_spans in enumerate(spans) if row_spans):
        starts, ends = merge_spans(*np.array(spans[row]).T)
        matches[row] |= {
            "n_hit": (ends - starts).sum(),
            "item_ids": sorted(item_ids_by_row[row] - {None}),
            "spans": [{"start": start, "end": end} for start, end in zip(starts, ends)],
            "remainder": remove_spans(texts[row], *words.byte_spans(row, starts, ends)),
        }
    return matches
