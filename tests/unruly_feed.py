"""Generate a small feed with every known data quality issue, at far higher rates than a real feed.

All data is synthetic, and much of it is intentionally malformed.
"""

from datetime import UTC, datetime, timedelta
from itertools import count
from random import Random
from zoneinfo import ZoneInfo

from tests.building import NUMERIC_COLUMNS, make_poll_text, make_response_body

# Case, whitespace and code points are significant; the last two sort differently in UTF-16.
SYMBOLS = [
    "HOT",
    "TWIN",
    "TWIN2",
    "FLAT",
    "BIG",
    "hot",
    "HOT ",
    "",
    'a"b,\n/=',
    "Ａ",
    "𝐀",
]

# In exchange local time. Covers market open and close, local and UTC midnight, and both DST changes.
SESSION_STARTS = [
    datetime(2024, 3, 8, 9, 20),
    datetime(2024, 3, 8, 23, 40),
    datetime(2024, 3, 10, 1, 45),
    datetime(2024, 3, 11, 15, 35),
    datetime(2024, 3, 12, 19, 45),
    datetime(2024, 11, 3, 1, 40),
]
SESSION_MINUTES = 36

EDGE_CASE_NUMBERS = [
    *[
        None,
        "",
        "N/A",
        "NaN",
        "1,204.5",
        "1e2",
        "+5",
        ".5",
        "7\n",
        "\N{ARABIC-INDIC DIGIT THREE}",
    ],
    *[
        " 9.5 ",
        "0",
        "-0.0000",
        "-3",
        "0.0001",
        "000000001",
        "999999999.9999",
        "-999999999.9999",
    ],
]
EDGE_CASE_TIMES = [
    None,
    "",
    "soon",
    "2024-02-30 10:00:00",
    "2024-03-11 24:00:00",
    "2024-03-11 15:40:30",
    "2024-03-11T15:40:00",
    "1970-01-01 00:00:00",
    "1969-12-31 23:58:00",
    "2024-03-10 02:30:00",
    "0001-01-01 00:00:00",
    "1582-10-10 10:00:00",
    "9999-12-31 23:59:00",
]
EDGE_CASE_FILES = [
    *[
        "",
        " ",
        "null",
        "{}",
        '"[]"',
        "[1]",
        "[null]",
        "[[]]",
        "[]]",
        "[],[]",
        '[{}, ""]',
    ],
    *[
        "[]",
        "[ ]\n",
        "[{}]",
        '[{"Symbol": "HOT"}]',
        r'[{"symbol": "HOT", "extra": [1]}]',
    ],
]
EDGE_CASE_BODIES = [
    None,
    "",
    "<html>Bad gateway</html>",
    "[]",
    "{}",
    '{"Note": "Time out", "time series": {}}',
    '{"Time Series": {}}',
    '{"Time Series": null}',
    '{"Time Series": {"2024-03-11 15:41:00": {}}}',
    '{"Time Series": {"soon": {"4. close": "1"}}}',
    '{"Time A": {}, "Time B": {"2024-03-11 15:40:00": {"4. close": "1"}}}',
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    generator = _FeedGenerator(Random(seed))
    return {
        "landed_bars": generator.archive(),
        "poll_files": generator.files(),
        "quote_responses": generator.responses(),
        "watchlists": generator.watchlists(),
        "events": generator.events(),
    }


class _FeedGenerator:
    def __init__(self, random: Random) -> None:
        self.random = random
        self.ids = count(-50)
        self.lists = {
            1: SYMBOLS,
            2: ["HOT", "HOT", "FLAT"],
            3: ["HOT", "TWIN", "UNLISTED"],
        }
        self.walks = {symbol: self._walk() for symbol in [*SYMBOLS, "UNLISTED"]}
        self.walks["TWIN2"] = self.walks["TWIN"]
        self.walks["FLAT"] = [100_000] * len(self.walks["FLAT"])
        self.walks["BIG"] = [ticks + 9_999_990_000_000 for ticks in self.walks["BIG"]]

    def archive(self) -> list[dict]:
        rows = []
        for poll_metadata, bars in self._polls():
            copies = self.random.choices([1, 2, 60], [90, 9, 1])[0]
            rows += [
                {**poll_metadata, "pos": pos, **bar} for pos, bar in enumerate(bars)
            ] * copies
        return self.random.sample(rows, len(rows))

    def files(self) -> list[dict]:
        rows = []
        for poll_metadata, bars in self._polls():
            text = make_poll_text(bars)
            malformed_texts = [
                text[:-9],
                text + "x",
                text + text,
                text.replace('"', "'"),
                text[1:-1],
            ]
            text = self._mostly(text, EDGE_CASE_FILES + malformed_texts, 0.1)
            rows.append({**poll_metadata, "file_name": "poll.json", "file_text": text})
        return self.random.sample(rows, len(rows))

    def responses(self) -> list[dict]:
        rows, bars_by_symbol = [], {}
        for poll_metadata, bars in self._polls():
            for bar in bars[:3]:
                symbol = bar["symbol"] or "HOT"
                recent_bars = bars_by_symbol[symbol] = [
                    bar,
                    *bars_by_symbol.get(symbol, []),
                ][:6]
                body = make_response_body(
                    self.random.sample(recent_bars, len(recent_bars))
                )
                rows.append(
                    {
                        **poll_metadata,
                        "response_id": next(self.ids),
                        "symbol": symbol,
                        "fetched_at": poll_metadata["landed_at"]
                        - self._seconds(0, 0, 20),
                        "body": self._mostly(
                            body, [*EDGE_CASE_BODIES, body[:-3], body + "}"], 0.15
                        ),
                    }
                )
        return rows

    def watchlists(self) -> list[dict]:
        symbols_by_poller = {
            **self.lists,
            3: ["HOT", "TWIN", "SILENT"],
            4: ["FLAT", "HOT"],
        }
        return [
            {"poller_id": poller_id, "list_pos": list_pos, "symbol": symbol}
            for poller_id, symbols in symbols_by_poller.items()
            for list_pos, symbol in enumerate(symbols)
        ]

    def events(self) -> list[dict]:
        edge_case_props = [
            None,
            "",
            "{}",
            '{"k": 1.5}',
            '{"k": "3"}',
            '{"k": 4',
            f'{{"k": {2**64}}}',
        ]
        return [
            {
                "event_id": self.random.randrange(40),
                "ts": self._mostly(
                    SESSION_STARTS[0] + self._seconds(*range(0, 9000, 600)), [None]
                ),
                "event_type": self._mostly(self.random.choice(SYMBOLS[4:8]), [None]),
                "value": self._mostly(
                    self.random.random(), [None, float("nan"), float("-inf")]
                ),
                "props": self._mostly(
                    f'{{"k": {self.random.randint(-5, 9)}}}', edge_case_props, 0.3
                ),
            }
            for _ in range(300)
        ]

    def _polls(self) -> list[tuple[dict, list[dict]]]:
        """Generate polls with coarse arrival times, so many tie or fall on a window boundary."""
        polls = []
        for session_index, session_start in enumerate(SESSION_STARTS):
            for minute in range(SESSION_MINUTES):
                ts = session_start + timedelta(minutes=minute)
                utc_ts = ts.replace(tzinfo=ZoneInfo("America/New_York")).astimezone(UTC)
                for poller_id, symbols in self.lists.items():
                    if self.random.random() < (0.05 if poller_id == 1 else 0.7):
                        continue
                    delay = self._mostly(
                        self._seconds(0, 30, 60), self._odd_delays(), 0.12
                    )
                    poll_metadata = {
                        "poll_id": next(self.ids),
                        "poller_id": poller_id,
                        "landed_at": utc_ts.replace(tzinfo=None) + delay,
                    }
                    step = session_index * SESSION_MINUTES + minute
                    polls.append(
                        (
                            poll_metadata,
                            [self._bar(symbol, ts, step) for symbol in symbols],
                        )
                    )
        return polls

    def _bar(self, symbol: str, ts: datetime, step: int) -> dict:
        open_ticks, close_ticks = self.walks[symbol][step : step + 2]
        if symbol == "HOT":
            close_ticks += self.random.choice([0, 0, 1, -1000])
        ohlc_ticks = [
            open_ticks,
            max(open_ticks, close_ticks),
            min(open_ticks, close_ticks),
            close_ticks,
        ]
        price_strings = [
            f"{ticks // 10_000}.{ticks % 10_000:04}" for ticks in ohlc_ticks
        ]
        volume = str(
            self._mostly(
                self.random.choice([0, 100, 100, 300]), [999_999_999_999, 5000]
            )
        )
        ohlcv_values = [
            self._mostly(text, EDGE_CASE_NUMBERS, 0.02)
            for text in [*price_strings, volume]
        ]
        return {
            "symbol": self._mostly(symbol, [None], 0.01),
            "bar_time": self._mostly(str(ts), EDGE_CASE_TIMES),
            "price_data": self._mostly(
                dict(zip(NUMERIC_COLUMNS, ohlcv_values)), [None], 0.01
            ),
        }

    def _walk(self) -> list[int]:
        """Generate random-walk prices in ticks. Steps of 0.1 create ties that floats would break."""
        prices = [100_000]
        for _ in range(len(SESSION_STARTS) * SESSION_MINUTES):
            prices.append(
                prices[-1] + self.random.choice([-2000, -1000, 0, 1000, 2000])
            )
        return prices

    def _odd_delays(self) -> list[timedelta]:
        return [
            timedelta(seconds=s)
            for s in (-18_000, -0.000_001, 600, 600.000_001, 900, 7200)
        ]

    def _seconds(self, *choices: int) -> timedelta:
        return timedelta(seconds=self.random.choice(choices))

    def _mostly(self, default, edge_cases: list, edge_case_rate: float = 0.04):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < edge_case_rate
            else default
        )
