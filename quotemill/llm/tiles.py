"""Partition hash buckets of any size into tiles small enough to compare in a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.cluster import skew_join

TILE_KEYS = ["bucket", "low_chunk", "high_chunk"]


def assign_tiles(members: DataFrame, id_col: str, chunk_rows: int) -> DataFrame:
    """Assign the ``members`` of each ``bucket`` to tiles so each pair is compared in exactly one.

    Each bucket is hash-partitioned into chunks of about ``chunk_rows`` rows, and a tile holds one
    or two chunks. Rows are replicated once per tile, with their ``chunk`` and the `TILE_KEYS`
    columns. Members of the same non-null ``family`` need no comparison, so the largest family in
    an oversized bucket is paired only with rows outside it. This makes the cost of a large group
    of duplicates linear rather than quadratic.
    """
    family_counts = members.groupBy("bucket", "family").count()
    largest = F.max(F.when(F.col("family").isNotNull(), F.struct("count", "family")))
    buckets = family_counts.groupBy("bucket").agg(
        F.sum("count").alias("size"), largest.alias("largest")
    )
    buckets = buckets.filter(F.col("size") > F.coalesce("largest.count", F.lit(1)))

    is_oversized = F.col("size") > chunk_rows
    n_inner_rows = F.coalesce(F.when(is_oversized, F.col("largest.count")), F.lit(0))
    layout = buckets.select(
        "bucket",
        F.when(is_oversized, F.col("largest.family")).alias("inner_family"),
        F.ceil(n_inner_rows / chunk_rows).alias("inner_chunks"),
        F.ceil((F.col("size") - n_inner_rows) / chunk_rows).alias("outer_chunks"),
    )

    is_inner = F.col("family") == F.col("inner_family")
    id_hash = F.xxhash64(id_col)
    n_inner = F.col("inner_chunks")
    n_outer = F.col("outer_chunks")
    chunk = F.when(is_inner, n_outer + F.pmod(id_hash, n_inner)).otherwise(
        F.pmod(id_hash, n_outer)
    )
    paired_chunks = F.sequence(
        F.lit(0), F.when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1
    )
    replicated = skew_join(members, layout, "bucket").select(
        *members.columns,
        chunk.alias("chunk"),
        F.explode(paired_chunks).alias("partner")
    )
    return replicated.withColumns(
        {
            "low_chunk": F.least("chunk", "partner"),
            "high_chunk": F.greatest("chunk", "partner"),
        }
    ).drop("partner")
