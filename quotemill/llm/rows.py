"""Normalize input DataFrames with arbitrary ids and columns for use by the operators."""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.cluster import settle

BLOCK_BYTES = 4 << 20


def deduplicate_by_id(df: DataFrame, order_by: Column | None = None) -> DataFrame:
    """Deduplicate an (id, value) DataFrame, keeping each id's maximum by value or ``order_by``.

    All rows with a null id are kept. If ids are already unique, values are not read or shuffled.
    """
    id_col, value_col = df.columns
    num_ids, num_distinct_ids = df.agg(
        F.count(id_col), F.count_distinct(id_col)
    ).first()
    if num_ids == num_distinct_ids:
        return df
    max_value = F.max(value_col) if order_by is None else F.max_by(value_col, order_by)
    deduplicated = (
        df.filter(F.col(id_col).isNotNull())
        .groupBy(id_col)
        .agg(max_value.alias(value_col))
    )
    return settle(deduplicated.unionByName(df.filter(F.col(id_col).isNull())))


def texts_by_id(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``doc_id`` and ``text`` (as UTF-8 bytes) and apply `deduplicate_by_id`."""
    doc_id = F.col(id_col).cast("bigint")
    text = F.col(text_col).cast("binary")
    return deduplicate_by_id(docs.select(doc_id.alias("doc_id"), text.alias("text")))


def pack_with_unique_key(df: DataFrame, id_col: str) -> DataFrame:
    """Pack each row into a ``row`` struct and add a unique ``key``.

    The id is used as the key if it is unique and non-null. Otherwise, surrogate keys are generated
    in read order and materialized so that task retries cannot assign different ones.
    """
    row = F.struct("*").alias("row")
    key = F.col(id_col).cast("bigint")
    num_rows, num_distinct_ids = df.agg(F.count("*"), F.count_distinct(key)).first()
    if num_rows == num_distinct_ids:
        return df.select(key.alias("key"), row)
    return settle(df.select(F.monotonically_increasing_id().alias("key"), row))


def unpack_rows(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Expand the ``row`` struct and append ``extra_cols``, replacing fields with the same names."""
    fields = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(*(F.col("row")[name].alias(name) for name in fields), *extra_cols)


@dataclass(frozen=True)
class Blocks:
    """Documents hash-partitioned by id into ``count`` blocks, each small enough to fit in memory.

    Block assignment is deterministic, so a retried task sees exactly the same rows.
    """

    rows: DataFrame
    count: int

    @classmethod
    def of(
        cls, docs: DataFrame, size: Column, block_size: int = BLOCK_BYTES
    ) -> "Blocks":
        total_size = docs.agg(F.sum(size)).first()[0] or 0
        num_blocks = max(
            ceil(total_size / block_size),
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        partition_key = F.coalesce("doc_id", F.xxhash64(*docs.columns))
        return cls(
            docs.withColumn(
                "block", F.pmod(F.xxhash64(partition_key), F.lit(num_blocks))
            ),
            num_blocks,
        )

    def visit(
        self,
        annotations: DataFrame,
        id_col: str,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup documents and ``annotations`` by block and pass both to ``func``, sorted by id."""
        annotations = annotations.withColumn(
            "block", F.pmod(F.xxhash64(id_col), F.lit(self.count))
        )

        def process_block(docs: pa.Table, block_annotations: pa.Table) -> pa.Table:
            return func(docs.sort_by("doc_id"), block_annotations.sort_by(id_col))

        cogrouped = self.rows.groupBy("block").cogroup(annotations.groupBy("block"))
        return cogrouped.applyInArrow(process_block, schema)
