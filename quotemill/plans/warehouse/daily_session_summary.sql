SELECT symbol, trade_date,
    s.open / 1e4 AS open, s.high / 1e4 AS high, s.low / 1e4 AS low, s.close / 1e4 AS close,
    volume, bar_count, vwap,
    lag(s.close) OVER earlier / 1e4 AS prev_close,
    (s.close - lag(s.close) OVER earlier) / lag(s.close) OVER earlier AS day_return
FROM (
    SELECT symbol, trade_date,
        arg_min(open, ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, ts) AS close,
        sum(volume)::BIGINT AS volume,
        count(*) AS bar_count,
        sum(close::HUGEINT * volume) / (nullif(sum(volume), 0) * 1e4) AS vwap
    FROM final_bars
    WHERE in_session
    GROUP BY ALL
) s
WINDOW earlier AS (PARTITION BY symbol ORDER BY trade_date)
