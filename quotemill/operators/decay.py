"""Exponential smoothing over full time series without sequential row-by-row processing.

The recurrence ``y = factor ** elapsed * y_prev + x`` unrolls to a weighted sum of all earlier
``x``. Within a time block, this is a rescaled running sum of ``x / factor ** t``. Block length is
limited so that the weights fit in a double. Each block is initialized from the totals of the
preceding blocks, so all blocks can be computed in parallel.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.operators.sequences import cumulative_frame

# Orders of magnitude by which weights decay across one block.
DECADES_PER_BLOCK = 200
# At that rate, a total underflows to exactly 0 after two full blocks.
LOOKBACK_BLOCKS = 2


def decayed_sums(
    df: DataFrame, by: str, time_col: str, columns: list[str], factor: float
) -> DataFrame:
    """Replace each of ``columns`` with its per-group running sum, decayed by ``factor`` per step.

    ``time_col`` must hold an integer time step that is unique within each group.
    """
    if not 0 < factor < 1:
        raise ValueError(f"the factor must lie between 0 and 1, not {factor}")
    block_size = max(1, int(DECADES_PER_BLOCK / -math.log10(factor)))
    tick = F.col("tick")
    with_blocks = df.withColumns(
        {
            "block": F.floor(F.col(time_col) / block_size),
            "tick": F.pmod(time_col, F.lit(block_size)),
            **{c: F.col(c).cast("double") for c in columns},
        }
    )

    offset = F.col("ahead")
    carry_rows = (
        with_blocks.groupBy(by, "block")
        .agg(
            *[
                F.sum(F.col(c) * F.pow(factor, block_size - tick)).alias(c)
                for c in columns
            ]
        )
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(LOOKBACK_BLOCKS))))
        .select(
            by,
            (F.col("block") + offset).alias("block"),
            F.lit(0).alias("tick"),
            *[
                (F.col(c) * F.pow(factor, (offset - 1) * block_size)).alias(c)
                for c in columns
            ],
        )
    )

    # Carry rows have a null time step, so they sort before the block's data rows.
    block_window = cumulative_frame(Window.partitionBy(by, "block").orderBy(time_col))
    weight = F.pow(factor, tick)
    sums = {c: F.sum(F.col(c) / weight).over(block_window) * weight for c in columns}
    return (
        with_blocks.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(sums)
        .filter(F.col(time_col).isNotNull())
        .drop("block", "tick")
    )
