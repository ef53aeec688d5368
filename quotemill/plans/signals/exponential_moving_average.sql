WITH RECURSIVE closes AS MATERIALIZED (
    SELECT symbol, ts, close / 1e4 AS close, row_number() OVER in_time AS bar_no,
        pow(9 / 11, date_diff('minute', lag(ts) OVER in_time, ts)) AS weight
    FROM final_bars
    WINDOW in_time AS (PARTITION BY symbol ORDER BY ts)
), smoothed AS (
    SELECT *, close AS ema FROM closes WHERE bar_no = 1
    UNION ALL
    SELECT c.*, c.weight * ema + (1 - c.weight) * c.close
    FROM smoothed s
    JOIN closes c ON c.symbol = s.symbol AND c.bar_no = s.bar_no + 1
)
SELECT symbol, ts, close, ema
FROM smoothed
