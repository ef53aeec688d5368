"""A salted join that keeps tasks balanced when join keys are skewed."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.sizes import hot_group_sizes, rows_per_task, shuffle_tasks

# Buckets are hash-partitioned, so an even load takes a few per task. More would only add overhead.
SALT_BUCKETS_PER_TASK = 4


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    also_on: Sequence[str] = (),
    fan_out: int = 1,
    sized_by: DataFrame | None = None,
    lane_rows: int | None = None,
) -> DataFrame:
    """Compute ``rows.join(lookup, [key, *also_on], how)``, salting each hot ``key`` into buckets.

    Only lookup rows for hot keys are replicated, once per salt bucket. Spark can still broadcast
    the lookup if it is small enough. The remaining arguments affect the plan but not the result:

    * ``fan_out``: estimated output rows per row of ``rows``. A key can be hot because of its output
      size, which Spark's built-in skew handling cannot detect.
    * ``sized_by``: a cheaper DataFrame to use instead of ``rows`` for counting keys.
    * ``lane_rows``: the row count above which a key is hot. Defaults to the session's rows per task.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the repeated lookup rows")
    bucket_size = max(1, (lane_rows or rows_per_task(rows.sparkSession)) // fan_out)
    num_partitions = shuffle_tasks(rows.sparkSession)
    join_keys = [key, *also_on]
    if hot_key_sizes := hot_group_sizes(
        rows if sized_by is None else sized_by, [key], bucket_size
    ):
        entries = ", ".join(
            f"{key_hash}L, {min(ceil(size / bucket_size), num_partitions * SALT_BUCKETS_PER_TASK)}"
            for key_hash, size in hot_key_sizes.items()
        )
        buckets = F.coalesce(
            F.try_element_at(F.expr(f"map({entries})"), F.xxhash64(key)), F.lit(1)
        )
        # Salt by row content and input partition so that a retried task assigns the same buckets.
        salt = F.xxhash64(F.spark_partition_id(), *rows.columns)
        rows = rows.withColumn("lane", F.pmod(salt, buckets).cast("int"))
        lookup = lookup.withColumn("lane", F.explode(F.sequence(F.lit(0), buckets - 1)))
        join_keys.append("lane")
    if fan_out > 1:
        # By default, Spark would size partitions for the small input rather than the large output.
        rows = rows.repartition(num_partitions, *join_keys)
    return rows.join(lookup, join_keys, how).drop("lane")
