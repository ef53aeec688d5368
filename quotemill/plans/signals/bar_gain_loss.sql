SELECT symbol, rn, ts, b.close / 1e4 AS close, b.before / 1e4 AS prev_close,
    greatest(b.close - b.before, 0) / 1e4 AS gain,
    greatest(b.before - b.close, 0) / 1e4 AS loss
FROM (
    SELECT *, row_number() OVER in_time AS rn, lag(close) OVER in_time AS before
    FROM archive_bars
    WHERE dated
    WINDOW in_time AS (PARTITION BY symbol ORDER BY ts, close NULLS FIRST)
) b
