"""Test data builders. All symbols, prices and texts in the tests are synthetic."""

import json
import os
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.poll_folder import PollFolder
from quotemill.sources.tables import SCHEMAS

NUMERIC_COLUMNS = ("open", "high", "low", "close", "volume")
ID = pa.int64()
TEXT = pa.string()
TIME = pa.timestamp("us")
PRICE_DATA_TYPE = pa.struct(dict.fromkeys(NUMERIC_COLUMNS, TEXT))
TABLE_COLUMNS = {
    "landed_bars": {
        "poll_id": ID,
        "pos": pa.int32(),
        "poller_id": ID,
        "landed_at": TIME,
        "symbol": TEXT,
        "bar_time": TEXT,
        "price_data": PRICE_DATA_TYPE,
    },
    "poll_files": {
        "poll_id": ID,
        "poller_id": ID,
        "file_name": TEXT,
        "landed_at": TIME,
        "file_text": TEXT,
    },
    "quote_responses": {
        "response_id": ID,
        "poll_id": ID,
        "poller_id": ID,
        "symbol": TEXT,
        "fetched_at": TIME,
        "body": TEXT,
    },
    "watchlists": {"poller_id": ID, "list_pos": pa.int32(), "symbol": TEXT},
    "events": {
        "event_id": ID,
        "ts": TIME,
        "event_type": TEXT,
        "value": pa.float64(),
        "props": TEXT,
    },
}

_ids = count(1)


def exchange_time(minute: float) -> datetime:
    """Return the exchange-local time ``minute`` minutes after 10:00 on a fixed Tuesday."""
    return datetime(2024, 3, 12, 10) + timedelta(minutes=minute)


def utc(minute: float) -> datetime:
    """Return ``exchange_time(minute)`` converted to UTC."""
    return exchange_time(minute) + timedelta(hours=4)


def make_bar(
    symbol: str | None, minute: int, close: object, **overrides: object
) -> dict:
    """Build a ``landed_bars`` row with a unique poll ID, arriving 30 seconds into ``minute``.

    All prices default to ``close``. ``overrides`` can set any column or OHLCV field.
    """
    ohlcv = {**dict.fromkeys(NUMERIC_COLUMNS, close), "volume": 100}
    ohlcv |= {
        name: overrides.pop(name) for name in NUMERIC_COLUMNS if name in overrides
    }
    return {
        "poll_id": next(_ids),
        "pos": 0,
        "poller_id": 1,
        "landed_at": utc(minute + 0.5),
        "symbol": symbol,
        "bar_time": str(exchange_time(minute)),
        "price_data": {
            name: None if value is None else str(value) for name, value in ohlcv.items()
        },
        **overrides,
    }


def make_bar_series(
    symbol: str, closes: Iterable[object], start: int = 0, **overrides: object
) -> list[dict]:
    """Build one bar per closing price, at one-minute intervals."""
    return [
        make_bar(symbol, minute, close, **overrides)
        for minute, close in enumerate(closes, start)
    ]


def make_poll_text(bars: Iterable[dict]) -> str:
    payload = [
        {
            "symbol": row["symbol"],
            "timestamp": row["bar_time"],
            "priceData": row["price_data"],
        }
        for row in bars
    ]
    return json.dumps(payload)


def make_poll(
    minute: float, content: Sequence[dict] | str, **overrides: object
) -> dict:
    """Build a ``poll_files`` row arriving at ``minute``, from either bars or raw text."""
    poll_id = next(_ids)
    return {
        "poll_id": poll_id,
        "poller_id": 1,
        "file_name": f"poll_{poll_id}.json",
        "landed_at": utc(minute),
        "file_text": content if isinstance(content, str) else make_poll_text(content),
        **overrides,
    }


def make_response_body(bars: Iterable[dict]) -> str:
    time_series = {
        row["bar_time"]: {
            f"{index}. {name}": (row["price_data"] or {}).get(name)
            for index, name in enumerate(NUMERIC_COLUMNS, 1)
        }
        for row in bars
    }
    return json.dumps(
        {"Meta Data": {"Time Zone": "Eastern"}, "Time Series": time_series}, indent=1
    )


def make_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(TABLE_COLUMNS[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def archive(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return make_df(spark, "landed_bars", rows)


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write the input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_COLUMNS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def land(folder: Path, polls: Sequence[dict]) -> PollFolder:
    """Add one Parquet file of polls to a streaming source folder using an atomic rename."""
    folder.mkdir(parents=True, exist_ok=True)
    file_name = f"polls_{next(_ids)}.parquet"
    pq.write_table(make_arrow_table("poll_files", polls), folder / f"_{file_name}")
    (folder / f"_{file_name}").rename(folder / file_name)
    return PollFolder(str(folder), "parquet")


def write_raw_poll_files(folder: Path, polls: Sequence[dict]) -> PollFolder:
    """Write one file per poll, with its modification time set to ``landed_at``."""
    folder.mkdir(parents=True, exist_ok=True)
    for row in polls:
        path = folder / row["file_name"]
        path.write_text(row["file_text"])
        os.utime(path, (0, row["landed_at"].replace(tzinfo=UTC).timestamp()))
    return PollFolder(str(folder))
