"""The four arrival-time analyses: moving average, profit, relative strength and volume.

All four are computed from *panes*: partial aggregates per symbol and arrival minute. Panes can be
merged in any order, so the streaming job and the batch replay share this code and produce the same
results.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.clock import EPOCH
from quotemill.functions.exact import count_sort_key
from quotemill.functions.indicators import mean_close, profit, profit_values, rsi
from quotemill.operators.ranking import select_rank_columns
from quotemill.operators.strength import close_range, moves_by_arrival
from quotemill.operators.windows import (
    MINUTES,
    TEN_MINUTES,
    TEN_MINUTES_EVERY_FIVE,
    TEN_MINUTES_EVERY_ONE,
    WINDOW,
    Windows,
    merged_totals,
    totals,
)

# Number of symbols printed to the console for reports that show more than the top symbol.
TOP_N_ROWS = 20
# Numeric bar columns that are aggregated into panes.
PANE_NUMERIC_COLUMNS = ("open", "close", "volume")


@dataclass(frozen=True)
class Analysis:
    """A report definition: its metrics, windowing and display settings."""

    label: str
    title: str
    windows: Windows
    values: Callable[[], Mapping[str, Column]]  # the report's output columns
    metric: str  # the column used to rank symbols
    sort_key: Callable[[], Column]  # exact sort key for the metric
    shown_rows: int
    value_type: str = "double"
    follows_bar_order: bool = (
        False  # requires panes per bar time and windows with enough polls
    )
    numbers: tuple[str, ...] = PANE_NUMERIC_COLUMNS  # required numeric input columns

    def counted_from(self, origin: datetime) -> "Analysis":
        return replace(self, windows=self.windows.counted_from(origin))

    def in_own_rows(self, value: Column | int) -> Column:
        """Return ``value`` for rows that belong to this analysis, and null otherwise."""
        return F.when(F.col("analysis") == self.label, value)


def nullify_unused_columns(analyses: Sequence[Analysis], bars: DataFrame) -> DataFrame:
    """Null out the numeric columns of typed bars that no analysis uses, to skip parsing them."""
    unused = [
        name
        for name in PANE_NUMERIC_COLUMNS
        if all(name not in a.numbers for a in analyses)
    ]
    return bars.withColumns(
        {name: F.lit(None).cast(bars.schema[name].dataType) for name in unused}
    )


def aggregate_arrival_panes(
    bars: DataFrame, by: Sequence[str], *extra_aggs: Column, origin: datetime = EPOCH
) -> DataFrame:
    """Aggregate typed bars by arrival minute (``pane_start``) and the ``by`` columns."""
    windowed = MINUTES.counted_from(origin).assign(bars, "landed_at", "pane")
    return windowed.groupBy("pane_start", *by).agg(
        *totals(), *close_range(), *extra_aggs
    )


def pane_totals(
    panes: DataFrame, windows: Windows, by: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Merge panes into per-window totals."""
    return (
        windows.assign(panes, "pane_start").groupBy(*WINDOW, *by).agg(*merged_totals())
    )


def build_report_rows(
    panes: DataFrame,
    analyses: Sequence[Analysis],
    get_ready_windows: Callable[[Windows], DataFrame],
) -> DataFrame:
    """Build one row per analysis, window and symbol, in the ``select_rank_columns`` schema.

    Columns that belong to other analyses are null. ``get_ready_windows`` returns the ``window_end``
    of each window with enough polls to compute the RSI.
    """
    groups = defaultdict(list)
    for analysis in analyses:
        groups[analysis.follows_bar_order, replace(analysis.windows, step=1)].append(
            analysis
        )
    symbol_panes = panes.filter("symbol IS NOT NULL")
    group_dfs = [aggregate_analyses(symbol_panes, group) for group in groups.values()]
    df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), group_dfs)

    # Join after the union so that one shuffle by window serves both the join and the ranking.
    for analysis in analyses:
        if analysis.follows_bar_order:
            ready_windows = get_ready_windows(analysis.windows).withColumn(
                "ready", F.lit(True)
            )
            df = df.join(ready_windows.hint("shuffle_hash"), "window_end", "left")
            df = df.filter(F.col("ready") | (F.col("analysis") != analysis.label)).drop(
                "ready"
            )
    return df


def metric(analyses: Sequence[Analysis]) -> Column:
    """Return the ranking metric column for the output of ``build_report_rows``."""
    return F.coalesce(*[F.col(a.metric).cast("double") for a in analyses]).alias(
        "metric"
    )


def aggregate_analyses(panes: DataFrame, analyses: Sequence[Analysis]) -> DataFrame:
    """Compute analyses that share the same aggregates and window length in one aggregation."""
    first = analyses[0]
    windows = replace(first.windows, step=gcd(*[a.windows.step for a in analyses]))
    aggregate_fn = moves_by_arrival if first.follows_bar_order else pane_totals
    labels = []
    computed_cols = {}
    output_cols = {"analysis": F.col("analysis")}
    for analysis in analyses:
        value_cols = analysis.values()
        labels.append(F.when(analysis.windows.start_at("window_start"), analysis.label))
        computed_cols |= {**value_cols, f"{analysis.label}_key": analysis.sort_key()}
        output_cols |= {name: analysis.in_own_rows(F.col(name)) for name in value_cols}

    df = (
        aggregate_fn(panes, windows)
        .withColumns(computed_cols)
        .withColumn("analysis", F.explode(F.array(*labels)))
        .filter("analysis IS NOT NULL")
    )
    sort_key = F.coalesce(*[a.in_own_rows(F.col(f"{a.label}_key")) for a in analyses])
    return select_rank_columns(df, sort_key, output_cols)


# The four standard reports. Labels are the output directory names that consumers depend on.
SMA = Analysis(
    label="sma",
    title="Average closing price",
    windows=TEN_MINUTES_EVERY_FIVE,
    values=lambda: {"avg_closing_price": mean_close().value()},
    metric="avg_closing_price",
    sort_key=lambda: mean_close().sort_key(),
    shown_rows=TOP_N_ROWS,
    numbers=("close",),
)
PROFIT = Analysis(
    label="mps",
    title="Most profitable stock",
    windows=TEN_MINUTES_EVERY_FIVE,
    values=profit_values,
    metric="profit",
    sort_key=lambda: profit().sort_key(),
    shown_rows=1,
    numbers=("open", "close"),
)
RSI = Analysis(
    label="rsi",
    title="Relative strength",
    windows=TEN_MINUTES_EVERY_ONE,
    values=lambda: {"rsi": rsi().value()},
    metric="rsi",
    sort_key=lambda: rsi().sort_key(),
    shown_rows=TOP_N_ROWS,
    follows_bar_order=True,
    numbers=("close",),
)
VOLUME = Analysis(
    label="hvt",
    title="Stock to buy, by volume",
    windows=TEN_MINUTES,
    values=lambda: {"total_volume": F.col("total_volume")},
    metric="total_volume",
    sort_key=lambda: count_sort_key(F.col("total_volume")),
    shown_rows=1,
    value_type="bigint",
    numbers=("volume",),
)
ALL_ANALYSES = (SMA, PROFIT, RSI, VOLUME)
