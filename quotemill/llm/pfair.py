"""Distributed proportionate-fair (Pfair) scheduling (Baruah et al. 1996).

Block ``j`` (zero-based) of a lane with weight ``w`` is released at slot ``floor(j / w)`` and is
due before slot ``ceil((j + 1) / w)``. Each slot is assigned to the released block with the earliest
deadline. After any number of slots, each lane is less than one block from its exact share.

The slots are split into segments. A segment depends on earlier ones only through the *backlog*:
the blocks released but not yet scheduled, which are fewer than the lanes. A first pass schedules
each segment with an empty backlog. The remaining blocks determine the actual backlogs (see
`Pfair.backlog_after`), which a second pass starts from. The result is identical to a sequential
pass over all slots.

Sources with equal weights have the same release times and deadlines, so they can share a *lane*,
where each is identified by its *seat* index. Each is scheduled exactly as if it had its own lane,
but memory usage grows only with the number of distinct weights.
"""

import heapq
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction
from functools import partial
from itertools import batched, islice, pairwise
from math import gcd, lcm
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quotemill.llm.cluster import ship_package
from quotemill.operators.sizes import shuffle_tasks

SLOTS_PER_SEGMENT = 20_000
# Limit on the combined size of all backlogs. Segments are lengthened as needed to stay within it.
MAX_CARRYOVER_BLOCKS = 500_000
_ROWS_PER_BATCH = 50_000


class Block(NamedTuple):
    """Block number ``block`` of a ``seat`` in a ``lane``. Higher-priority blocks sort first.

    A backlog entry also represents the blocks with the same number in the lane's later seats.
    """

    deadline: int
    lane: int
    block: int
    release: int
    seat: int = 0


class Pfair:
    """Earliest-deadline-first scheduler for weighted lanes. Ties go to the lowest lane.

    Weights are interpreted as exact decimals. Lanes with zero weight get no slots. Each lane has
    one seat unless ``seat_counts`` specifies more. Every seat has the lane's full weight, and seats
    are scheduled in ascending order.
    """

    def __init__(
        self, weights: Mapping[int, float], seat_counts: Mapping[int, int] | None = None
    ):
        exact_weights = {
            lane: Fraction(str(weight)) for lane, weight in weights.items() if weight
        }
        scale = lcm(*(weight.denominator for weight in exact_weights.values()))
        divisor = gcd(*(int(weight * scale) for weight in exact_weights.values()))
        self.quotas = {
            lane: weight * scale // divisor for lane, weight in exact_weights.items()
        }
        self._seats = {lane: (seat_counts or {}).get(lane, 1) for lane in self.quotas}
        self._period = sum(
            quota * self._seats[lane] for lane, quota in self.quotas.items()
        )

    def block(self, lane: int, index: int) -> Block:
        quota = self.quotas[lane]
        deadline = _ceil_div((index + 1) * self._period, quota)
        return Block(deadline, lane, index, index * self._period // quota)

    def serve(self, slots: range, backlog: list[Block]) -> Iterator[tuple[int, Block]]:
        """Yield ``(slot, block)`` assignments, updating the ``backlog`` heap in place."""
        lane_blocks = [
            map(partial(self.block, lane), indices)
            for lane, indices in self._released_in(slots)
        ]
        releases = heapq.merge(*lane_blocks, key=attrgetter("release"))
        next_block = next(releases, None)
        for slot in slots:
            while next_block and next_block.release <= slot:
                heapq.heappush(backlog, next_block)
                next_block = next(releases, None)
            if backlog:
                block = heapq.heappop(backlog)
                if self._waiting(block) > 1:
                    heapq.heappush(backlog, block._replace(seat=block.seat + 1))
                yield slot, block

    def left_over(self, slots: range) -> list[Block]:
        """Return the backlog after scheduling ``slots`` with an empty initial backlog."""
        backlog = []
        for _ in self.serve(slots, backlog):
            pass
        return backlog

    def backlog_after(
        self,
        slots: range,
        initial_backlog: Sequence[Block],
        local_backlog: Sequence[Block],
    ) -> list[Block]:
        """Compute the sorted backlog after ``slots`` without scheduling them.

        ``initial_backlog`` must be sorted, and ``local_backlog`` is the result of `left_over`.

        For any priority cutoff, the blocks above it either fill every slot, leaving those with the
        lowest priority, or run out at some point, making the initial backlog irrelevant. The actual
        backlog is the larger of the two cases (Lindley 1952), at every cutoff simultaneously.
        """
        released = dict(self._released_in(slots))
        lane_blocks = [
            map(partial(self.block, lane), reversed(indices))
            for lane, indices in released.items()
        ]
        remaining = (
            sum(indices.stop * self._seats[lane] for lane, indices in released.items())
            - slots.stop
        )
        busy_counts = Counter()
        for block in heapq.merge(reversed(initial_backlog), *lane_blocks, reverse=True):
            if not remaining:
                break
            busy_counts[block._replace(seat=0)] = num_pending = min(
                self._waiting(block), remaining
            )
            remaining -= num_pending
        idle_counts = Counter(
            {block._replace(seat=0): self._waiting(block) for block in local_backlog}
        )

        backlog, busy_total, idle_total = [], 0, 0
        for block in sorted(busy_counts.keys() | idle_counts.keys()):
            num_higher_priority = max(busy_total, idle_total)
            busy_total = busy_total + busy_counts[block]
            idle_total = idle_total + idle_counts[block]
            if num_pending := max(busy_total, idle_total) - num_higher_priority:
                backlog.append(
                    block._replace(seat=self._seats[block.lane] - num_pending)
                )
        return backlog

    def _waiting(self, block: Block) -> int:
        """Return the number of pending blocks that a backlog entry represents."""
        return self._seats[block.lane] - block.seat

    def _released_in(self, slots: range) -> Iterator[tuple[int, range]]:
        """Yield each lane with the range of block indices it releases during ``slots``."""
        for lane, quota in self.quotas.items():
            start, end = (
                _ceil_div(x * quota, self._period) for x in (slots.start, slots.stop)
            )
            yield lane, range(start, end)


def build_schedule(
    spark: SparkSession,
    scheduler: Pfair,
    n_slots: int,
    slots_per_segment: int = SLOTS_PER_SEGMENT,
) -> DataFrame:
    """Schedule the first ``n_slots``, returning one row per ``slot`` with its `Block` fields.

    ``slots_per_segment`` controls how the work is partitioned and does not affect the result.
    """
    ship_package(spark)
    max_segments = MAX_CARRYOVER_BLOCKS // max(len(scheduler.quotas), 1)
    num_segments = max(min(_ceil_div(n_slots, slots_per_segment), max_segments), 1)
    segments = [
        range(*bounds)
        for bounds in pairwise(
            n_slots * x // num_segments for x in range(num_segments + 1)
        )
    ]
    backlogs = spark.sparkContext.broadcast(
        _compute_backlogs(spark, scheduler, segments)
    )

    def schedule_segment(segment_id: int) -> Iterator[tuple[int, Block]]:
        return scheduler.serve(segments[segment_id], list(backlogs.value[segment_id]))

    return _map_segments(spark, num_segments, schedule_segment, "slot")


def _compute_backlogs(
    spark: SparkSession, scheduler: Pfair, segments: list[range]
) -> list[list[Block]]:
    """Compute the initial backlog of each segment."""

    def compute_local_backlog(segment_id: int) -> Iterator[tuple[int, Block]]:
        return (
            (segment_id, block) for block in scheduler.left_over(segments[segment_id])
        )

    local_backlogs = [[] for _ in segments[:-1]]
    if local_backlogs:
        for segment_id, *fields in _map_segments(
            spark, len(local_backlogs), compute_local_backlog, "stretch"
        ).collect():
            local_backlogs[segment_id].append(Block(*fields))
    backlogs = [[]]
    for slots, local_backlog in zip(segments, local_backlogs):
        backlogs.append(scheduler.backlog_after(slots, backlogs[-1], local_backlog))
    return backlogs


def _map_segments(
    spark: SparkSession,
    num_segments: int,
    func: Callable[[int], Iterator[tuple[int, Block]]],
    index_col: str,
) -> DataFrame:
    """Apply ``func`` to each segment, returning rows of ``index_col`` and the `Block` fields."""
    col_names = [index_col, *Block._fields]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        segment_ids = (
            segment_id for batch in batches for segment_id in batch["id"].to_pylist()
        )
        rows = (
            (index, *block)
            for segment_id in segment_ids
            for index, block in func(segment_id)
        )
        for chunk in batched(rows, _ROWS_PER_BATCH):
            yield pa.record_batch(
                [pa.array(column, pa.int64()) for column in zip(*chunk)], col_names
            )

    segments = spark.range(
        num_segments, numPartitions=min(num_segments, shuffle_tasks(spark))
    )
    return segments.mapInArrow(
        process_partition, ", ".join(f"{column} bigint" for column in col_names)
    )


def _ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)
