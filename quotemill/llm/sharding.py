"""Split a corpus into equal-sized, stratified shards that preserve its source distribution.

Rows are shuffled with a seed and ranked within each source. Dividing the rank by the source size
spreads each source evenly over [0, 1), so sorting by that fraction interleaves the sources
proportionally, and any contiguous range is a representative sample. Only keys are ranked, so the
full rows are shuffled just once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.cluster import skew_join, settle
from quotemill.llm.ordering import uniform, with_prefix_sum
from quotemill.llm.rows import pack_with_unique_key, unpack_rows


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    *,
    strata: Sequence[str] = ("source",),
    seed: int = 0,
    id_col: str = "doc_id",
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive ``slot`` within that shard.

    Shard sizes differ by at most one row. The result depends on the ids, ``strata`` and seed, not
    on input partitioning. Text content is not inspected, so null, empty, long and duplicate texts
    get no special handling. Null is a separate stratum. If any ids are null or duplicated, each row
    still gets a unique assignment, derived from its input position. Existing ``shard`` and ``slot``
    columns are replaced, and empty input returns an empty result.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    packed = pack_with_unique_key(docs, id_col)
    stratum = F.to_json(F.struct(*(F.col("row")[name].alias(name) for name in strata)))
    keys = packed.select(
        "key", stratum.alias("stratum"), uniform("key", F.lit(seed)).alias("draw")
    )

    keys_with_counts = skew_join(keys, keys.groupBy("stratum").count(), "stratum")
    ranked = with_prefix_sum(
        keys_with_counts, "rank", F.lit(1), "draw", "key", within=["stratum"]
    )
    # Add a random offset per stratum so that equal-sized strata do not cluster at the same points.
    fraction = (F.col("rank") + uniform("stratum", F.lit(seed))) / F.col("count")
    normalized_ranks = settle(ranked.select("key", fraction.alias("fraction")))

    total = max(normalized_ranks.count(), 1)
    assignments = with_prefix_sum(
        normalized_ranks, "place", F.lit(1), "fraction", "key"
    ).selectExpr(
        "key",
        f"int(place * {n_shards} div {total}) AS shard",
        f"place - (shard * {total}L + {n_shards - 1}) div {n_shards} AS slot",
    )
    return unpack_rows(packed.join(assignments, "key"), "shard", "slot")


def write_shards(sharded: DataFrame, output_path: str) -> None:
    """Write the result of `assign_shards` to a new Parquet directory, partitioned by shard.

    A large shard is written by multiple tasks. Reading its files in name order gives slot order.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_path)
