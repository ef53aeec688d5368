"""Arrival-time window aggregation that never drops late or out-of-order files.

A watermark would bound streaming state by dropping late data. This module keeps no aggregation
state in memory. Each micro-batch is pre-aggregated into one-minute panes, which are appended to a
table, and the affected windows are recomputed from their panes and republished. The cost of a
micro-batch depends on the minutes it covers, not on how long the stream has been running.
"""

import operator
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import reduce
from itertools import batched
from threading import Lock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.clock import (
    hour_partition,
    iter_hour_partitions,
    timestamp_ntz_lit,
    utc_now,
)
from quotemill.operators.strength import MIN_POLLS
from quotemill.operators.windows import WINDOW_SCHEMA, Windows
from quotemill.sources.poll_folder import PollFolder
from quotemill.sources.polls import is_first_poll_row
from quotemill.storage import Table, cached
from quotemill.streaming.runner import (
    Schedule,
    build_foreach_batch_writer,
    running,
    await_streams,
)

MINUTE = timedelta(minutes=1)
# Publish a backlog of many disjoint days in chunks to keep each filter expression small.
SPANS_PER_PUBLICATION = 32


class WindowRange(NamedTuple):
    """An inclusive range of window end times. ``first`` and ``last`` are whole minutes apart."""

    first: datetime
    last: datetime


class ArrivalWindowStream:
    """A stream that aggregates polls into panes and publishes the windows that contain them.

    * ``summarize(polls)`` returns a micro-batch's panes, with a ``pane_start`` column. If they
      include `broken_count`, the number of malformed polls is reported to stderr.
    * ``publish(panes, is_due)`` writes the windows matching the ``is_due`` predicate, replacing
      their previous results. ``panes`` contains all the data for those windows.
    * ``window_minutes`` is the duration of the longest published window.

    A live run publishes a window once wall-clock time passes its end, even if the feed is idle,
    and flushes incomplete windows on shutdown. A catch-up run publishes all available windows.
    """

    def __init__(
        self,
        spark: SparkSession,
        feed: PollFolder,
        output_dir: str,
        summarize: Callable[[DataFrame], DataFrame],
        publish: Callable[[DataFrame, Column], None],
        window_minutes: int = 10,
    ) -> None:
        self._feed = feed
        self._polls = feed.stream(spark)
        self._output_dir = output_dir
        self._summarize = summarize
        self._publish = publish
        self._length = timedelta(minutes=window_minutes)
        self._panes = Table(
            spark,
            f"{output_dir}/panes",
            f"{summarize(self._polls).schema.toNullable().toDDL()}, hour string, batch_id bigint",
            partition_by=["hour", "batch_id"],
        )
        self._pending: list[WindowRange] = []
        self._lock = Lock()

    def run(self, schedule: Schedule) -> None:
        def publish_overdue() -> None:
            # An idle query has processed every file that landed over one trigger interval ago.
            if schedule.is_live and not query.status["isTriggerActive"]:
                self.publish_ended_by(
                    utc_now() - timedelta(seconds=schedule.every_seconds)
                )

        with self.running(schedule) as query:
            await_streams([query], schedule, meanwhile=publish_overdue)

    @contextmanager
    def running(self, schedule: Schedule) -> Iterator[StreamingQuery]:
        def process_batch(polls: DataFrame, batch_id: int) -> None:
            cutoff = utc_now() if schedule.is_live else None
            with self._lock:
                self._pending = merge_ranges(
                    [*self._pending, *self._store_panes(polls, batch_id)]
                )
            self.publish_ended_by(cutoff)

        if self._panes.is_marked("live"):
            self._pending = self._left_open()
        elif schedule.is_live:
            self._panes.mark("live")
        writer = build_foreach_batch_writer(self._polls, process_batch)
        with running(writer, self._output_dir, "panes", schedule) as query:
            yield query
        self.publish_ended_by(None)

    def publish_ended_by(self, time: datetime | None) -> None:
        """Publish the pending windows that have ended by ``time``, or all of them if it is None."""
        with self._lock:
            due, remaining = self._pending, []
            if due and time:
                # A poll implies that its minute has started. Advance the cutoff to that minute,
                # tolerating up to one minute of clock skew.
                pane_starts = [span.last - self._length for span in due]
                plausible_starts = [
                    start for start in pane_starts if start <= time + MINUTE
                ]
                due, remaining = split_ranges(due, max([time, *plausible_starts]))
            for spans in batched(due, SPANS_PER_PUBLICATION):
                self._publish(
                    self._panes_within(spans), _in_any_period("window_end", spans)
                )
            self._pending = remaining

    def _store_panes(self, polls: DataFrame, batch_id: int) -> list[WindowRange]:
        """Append a micro-batch's panes and return the affected windows as one range per hour."""
        with cached(
            self._summarize(polls).withColumn("hour", hour_partition("pane_start"))
        ) as panes:
            self._panes.append_batch(panes, batch_id)
            malformed = (
                F.sum("broken_count") if "broken_count" in panes.columns else F.lit(0)
            )
            stats = panes.groupBy("hour").agg(
                F.min("pane_start"), F.max("pane_start"), malformed
            )
            hourly_stats = stats.collect()
        if malformed_count := sum(count for *_, count in hourly_stats):
            print(
                f"Skipped {malformed_count} broken polls in {self._feed.path}, "
                f"which is read with the layout '{self._feed.layout}'",
                file=sys.stderr,
            )
        return [
            WindowRange(first + MINUTE, last + self._length)
            for _, first, last, _ in hourly_stats
        ]

    def _left_open(self) -> list[WindowRange]:
        """Return the windows that an interrupted live run may have left unpublished.

        These are the windows containing its latest pane. That pane's micro-batch may not have
        completed, so the latest pane from earlier micro-batches is included too.
        """
        latest_pane = self._newest_pane(F.lit(True))
        previous_pane = latest_pane and self._newest_pane(
            F.col("batch_id") < latest_pane.batch_id
        )
        starts = [pane.pane_start for pane in (latest_pane, previous_pane) if pane]
        return merge_ranges(
            WindowRange(start + MINUTE, start + self._length) for start in starts
        )

    def _newest_pane(self, condition: Column) -> Row | None:
        for hour in reversed(self._panes.partitions()):
            panes = self._panes.read([hour]).filter(condition)
            if latest_pane := panes.agg(
                F.max(F.struct("pane_start", "batch_id"))
            ).first()[0]:
                return latest_pane
        return None

    def _panes_within(self, spans: Sequence[WindowRange]) -> DataFrame:
        periods = [(first - self._length, last - MINUTE) for first, last in spans]
        hours = {hour for period in periods for hour in iter_hour_partitions(*period)}
        return self._panes.read(hours).filter(_in_any_period("pane_start", periods))


class WindowTable:
    """A table of window results, partitioned by hour so upserts rewrite only the affected hours."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: list[str]
    ) -> None:
        self._keys = ["window_end", *keys]
        self._table = Table(
            spark, path, f"{WINDOW_SCHEMA}, {schema}, hour string", ["hour"]
        )

    def save(self, rows: DataFrame) -> None:
        self._table.upsert(
            rows.withColumn("hour", hour_partition("window_start")), self._keys
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("hour")


def poll_count() -> Column:
    """Count non-empty files in ``explode_polls`` output. Each file counts toward one pane only."""
    return F.count_if(is_first_poll_row()).alias("poll_count")


def broken_count() -> Column:
    """Count a pane's malformed polls (text is not an array of bars) in ``explode_polls`` output."""
    return F.count_if(F.col("status") == "broken").alias("broken_count")


def well_polled(panes: DataFrame, windows: Windows) -> DataFrame:
    """Return the ``window_end`` of each window whose ``poll_count`` meets the minimum for RSI."""
    return (
        windows.assign(panes.filter("poll_count > 0"), "pane_start")
        .groupBy("window_end")
        .agg(F.sum("poll_count").alias("poll_count"))
        .filter(F.col("poll_count") >= MIN_POLLS)
        .select("window_end")
    )


def merge_ranges(spans: Iterable[WindowRange]) -> list[WindowRange]:
    """Merge overlapping or adjacent ranges and return them in chronological order."""
    merged: list[WindowRange] = []
    for span in sorted(spans):
        if merged and span.first <= merged[-1].last + MINUTE:
            merged[-1] = WindowRange(merged[-1].first, max(merged[-1].last, span.last))
        else:
            merged.append(span)
    return merged


def split_ranges(
    spans: Iterable[WindowRange], time: datetime
) -> tuple[list[WindowRange], list[WindowRange]]:
    """Split ranges into windows that have ended by ``time`` and windows that are still open."""
    ended_ranges, open_ranges = [], []
    for first, last in spans:
        cutoff = time - (time - first) % MINUTE
        if first <= cutoff:
            ended_ranges.append(WindowRange(first, min(last, cutoff)))
        if last > cutoff:
            open_ranges.append(WindowRange(max(first, cutoff + MINUTE), last))
    return ended_ranges, open_ranges


def _in_any_period(column: str, periods: Iterable[tuple[datetime, datetime]]) -> Column:
    conditions = [
        F.col(column).between(timestamp_ntz_lit(first), timestamp_ntz_lit(last))
        for first, last in periods
    ]
    return reduce(operator.or_, conditions)
