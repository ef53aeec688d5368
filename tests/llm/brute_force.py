"""Brute-force reference implementations that compute the operators' expected output."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations, groupby

from tests.llm.corpora import Doc, deduplicate_by_id, find_connected_components


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def windows(words: Sequence, length: int) -> list[tuple]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def find_covered_spans(positions: set[int]) -> list[tuple[int, int]]:
    runs = (
        list(run)
        for _, run in groupby(enumerate(sorted(positions)), lambda x: x[1] - x[0])
    )
    return [(run[0][1], run[-1][1] + 1) for run in runs]


def remove_repeated_words(docs: list[Doc], k: int) -> Iterator[tuple]:
    """Yield (ID, word count, removed word count, remaining text) for each document."""
    seen = set()
    for doc_id, text in deduplicate_by_id(docs):
        words = split_words(text)
        ngrams = windows(words, k) if doc_id is not None else []
        removed = {
            start + offset
            for start, x in enumerate(ngrams)
            if x in seen
            for offset in range(k)
        }
        seen.update(ngrams)
        remaining = b" ".join(
            word for index, word in enumerate(words) if index not in removed
        )
        yield doc_id, len(words), len(removed), remaining


def without_repeated_bytes(
    docs: list[Doc], length: int, keep_first: bool
) -> Iterator[tuple]:
    """Yield (ID, remaining bytes, byte count, removed byte count, removed spans) per document."""
    encoded_docs = [
        (doc_id, (text or "").encode()) for doc_id, text in deduplicate_by_id(docs)
    ]

    def hash_substrings(doc_id: int | None, text: bytes) -> Iterator[int]:
        starts = range(len(text) - length + 1 if doc_id is not None else 0)
        return (hash(text[start : start + length]) for start in starts)

    counts = Counter(x for doc in encoded_docs for x in hash_substrings(*doc))
    seen = set()
    for doc_id, text in encoded_docs:
        removal_mask = bytearray(len(text))
        for start, substring_hash in enumerate(hash_substrings(doc_id, text)):
            if substring_hash in seen or (
                not keep_first and counts[substring_hash] > 1
            ):
                removal_mask[start : start + length] = b"\1" * length
            seen.add(substring_hash)
        remaining = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, remaining, len(text), sum(removal_mask), tuple(
            x.span() for x in re.finditer(b"\1+", removal_mask)
        )


def find_near_duplicates(docs: list[Doc]) -> Iterator[tuple]:
    """Yield (ID, shingle count, component ID, keep flag) for each document."""
    shingle_sets = []
    for doc_id, text in deduplicate_by_id(docs):
        words = [word.lower() for word in split_words(text)]
        shingle_sets.append(
            (doc_id, set(windows(words, min(5, len(words)))) if words else set())
        )
    sets_with_id = [
        (doc_id, shingles) for doc_id, shingles in shingle_sets if doc_id is not None
    ]
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(sets_with_id, 2)
        if (overlap := len(a & b)) and 100 * overlap >= 75 * (len(a) + len(b) - overlap)
    ]
    components = find_connected_components(dict(sets_with_id), edges)
    return (
        (x, len(shingles), components.get(x), components.get(x) == x)
        for x, shingles in shingle_sets
    )


def find_similar_vectors(rows: list[tuple[int, list | None]]) -> Iterator[tuple]:
    """Yield (ID, neighbor count, component ID, keep flag) for each vector."""
    unit_vectors = {
        vec_id: [x / math.hypot(*vector) for x in vector]
        for vec_id, vector in rows
        if vector
        and all(x is not None and math.isfinite(x) for x in vector)
        and any(vector)
    }
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(unit_vectors.items(), 2)
        if len(a) == len(b) and math.sumprod(a, b) >= 0.9
    ]
    degrees = Counter(x for edge in edges for x in edge)
    components = find_connected_components(dict(rows), edges)
    return ((x, degrees[x], components[x], components[x] == x) for x, _ in rows)


def contamination(docs: list[Doc], benchmark_items: list[Doc]) -> Iterator[tuple]:
    """Yield (ID, word count, matched word count, item IDs, spans, contaminated) per document."""

    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        if words := tokenize(text):
            for ngram in windows(words, min(13, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start, ngram in enumerate(windows(words, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        item_ids = tuple(sorted(map(str, matched_ids)))
        yield doc_id, len(words), len(matched_positions), item_ids, tuple(
            find_covered_spans(matched_positions)
        ), is_contaminated
