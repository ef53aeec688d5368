"""Utilities for starting, scheduling and stopping streaming queries and replaying polls."""

import time
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quotemill.functions.clock import timestamp_ntz_lit
from quotemill.sources.poll_folder import PollFolder
from quotemill.sources.tables import repartition_small_input


@dataclass(frozen=True)
class Schedule:
    """Trigger interval and run duration of a streaming query.

    The query triggers every ``every_seconds`` for ``run_seconds`` (indefinitely if None).
    If ``every_seconds`` is None, it processes all available polls and then terminates.
    """

    every_seconds: float | None = None
    run_seconds: float | None = None

    @property
    def is_live(self) -> bool:
        return self.every_seconds is not None


CATCH_UP = Schedule()
# Trigger every minute for 30 minutes, plus 10 seconds so that the final windows can close.
LIVE = Schedule(every_seconds=60, run_seconds=1810)


def build_foreach_batch_writer(
    polls: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` with each micro-batch and its batch ID."""
    return polls.writeStream.foreachBatch(
        lambda batch_df, batch_id: process_batch(
            repartition_small_input(batch_df, "poll_id"), batch_id
        )
    )


def run_streams(
    output_dir: str, schedule: Schedule, **writers: DataStreamWriter
) -> None:
    """Run streams concurrently until the schedule ends, using keywords as checkpoint names."""
    with ExitStack() as stack:
        queries = [
            stack.enter_context(running(writer, output_dir, name, schedule))
            for name, writer in writers.items()
        ]
        await_streams(queries, schedule)


@contextmanager
def running(
    writer: DataStreamWriter, output_dir: str, name: str, schedule: Schedule
) -> Iterator[StreamingQuery]:
    """Start a streaming query and stop it when the context exits.

    On a live schedule, a final catch-up run then drains the entire backlog, regardless of size.
    """
    writer = writer.option("checkpointLocation", f"{output_dir}/checkpoints/{name}")
    if schedule.is_live:
        query = writer.trigger(
            processingTime=f"{schedule.every_seconds:f} seconds"
        ).start()
    else:
        query = writer.trigger(availableNow=True).start()
    try:
        yield query
        _await_micro_batch(query)
    finally:
        query.stop()
    if schedule.is_live:
        run_streams(output_dir, CATCH_UP, **{name: writer})


def await_streams(
    queries: list[StreamingQuery],
    schedule: Schedule,
    meanwhile: Callable[[], None] = lambda: None,
) -> None:
    """Block until all queries terminate or the run duration elapses; raise as soon as one fails."""
    timeout_seconds = (
        float("inf") if schedule.run_seconds is None else schedule.run_seconds
    )
    deadline = time.monotonic() + timeout_seconds
    while queries and time.monotonic() < deadline:
        queries = [query for query in queries if not query.awaitTermination(0.1)]
        meanwhile()


def _await_micro_batch(query: StreamingQuery) -> None:
    """Wait until the query is idle or, if it has a backlog, completes one more micro-batch."""

    def get_last_trigger_time() -> str | None:
        progress = query.lastProgress
        return progress and progress["timestamp"]

    initial_time = get_last_trigger_time()
    while get_last_trigger_time() == initial_time and (
        initial_time is None or query.status["isTriggerActive"]
    ):
        if query.awaitTermination(0.05):
            return


def replay_polls(
    polls: DataFrame, feed: PollFolder, n_batches: int = 2
) -> Iterator[PollFolder]:
    """Write recorded polls to ``feed`` in arrival order, yielding after each batch."""
    quantiles = [i / n_batches for i in range(1, n_batches + 1)]
    cutoffs = polls.agg(F.percentile_approx("landed_at", quantiles)).first()[0] or []
    landed_at = F.col("landed_at")
    for cutoff in sorted(set(cutoffs[:-1])):
        feed.land(polls.filter(landed_at <= timestamp_ntz_lit(cutoff)))
        polls = polls.filter(landed_at > timestamp_ntz_lit(cutoff))
        yield feed
    feed.land(polls)
    yield feed
