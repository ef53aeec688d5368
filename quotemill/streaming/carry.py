"""Table-backed state passed from one micro-batch to the next.

Spark's arbitrary stateful operators shuffle all rows for a key to one task and allow no upstream
aggregation. Storing state in a small table lets a job pre-aggregate a hot symbol's rows and then
apply window functions to the result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.storage import Table


class MicroBatchState:
    """State that alternates between two partitions, so a replayed batch's input stays intact."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._table = Table(
            spark, path, f"{schema}, batch_id bigint, slot int", ["slot"]
        )

    def before(self, batch_id: int) -> DataFrame:
        """Return the state saved by the previous micro-batch, which is empty for the first one."""
        state_df = self._table.read([(batch_id - 1) % 2])
        return state_df.filter(F.col("batch_id") == batch_id - 1).drop(
            "batch_id", "slot"
        )

    def save(self, state_df: DataFrame, batch_id: int) -> None:
        self._table.append_batch(
            state_df.withColumn("slot", F.lit(batch_id % 2)), batch_id
        )

    def latest(self) -> DataFrame:
        """Return the most recently saved non-empty state."""
        return self.before(self.last_batch() + 1)

    def last_batch(self) -> int:
        """Return the ID of the last micro-batch that saved any rows, or -1 if there is none."""
        return (
            self._table.read().agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
        )
