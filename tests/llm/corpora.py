"""Builders for small test corpora. All words, IDs and sources are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Doc = tuple[int | None, str | None]

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = "row key block start slot found family digest count cell rank score kept shard".split()


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    stems = ["ka", "Lo", "ñu", "weißberg", "verylongwordstem", "語"]
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return " ".join(f"{stems[word_id % len(stems)]}{word_id}" for word_id in word_ids)


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_edge_case_docs() -> list[Doc]:
    """Build documents with nulls, blanks, a repeated long text, ties and duplicate rows and IDs."""
    long_text = generate_text(900, 130_000)
    duplicate_text = generate_text(901, 80)
    return [
        (1001, None),
        (1002, None),
        (1003, ""),
        (1004, " \t\r\n\x0b\x0c "),
        (1005, "one"),
        (1006, "ONE"),
        (1007, "a b\x00c\x1fd  \n e"),
        (1008, long_text),
        (1009, "start " + long_text),
        (1010, duplicate_text),
        (1010, duplicate_text),
        (1011, "smaller"),
        (1011, "z " + duplicate_text),
        (1011, None),
        (-(2**62), duplicate_text.replace(" ", "\n", 3)),
        (2**62, duplicate_text),
        (None, duplicate_text),
        (None, duplicate_text),
        (None, None),
    ]


def deduplicate_by_id(docs: Iterable[Doc]) -> list[Doc]:
    """Keep the bytewise greatest text per ID, sort by ID, and append all rows with a null ID."""
    docs = sorted(docs, key=lambda doc: (doc[1] is not None, (doc[1] or "").encode()))
    text_by_id = {doc_id: text for doc_id, text in docs if doc_id is not None}
    return sorted(text_by_id.items()) + [doc for doc in docs if doc[0] is None]


def make_df(
    spark: SparkSession,
    rows: Sequence[tuple],
    add_conflicting_columns: bool = True,
    **column_types: pa.DataType,
) -> DataFrame:
    """Build a DataFrame (document schema by default), optionally with ``CONFLICTING_COLUMNS``."""
    column_types = column_types or {"doc_id": pa.int64(), "text": pa.string()}
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    extra_columns = {
        name: F.lit(name) for name in CONFLICTING_COLUMNS if add_conflicting_columns
    }
    return spark.createDataFrame(table).coalesce(3).withColumns(extra_columns)


def count_rows(rows: DataFrame | Iterable[tuple]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
