WITH placed AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, landed_at) AS window_start,
        close - lag(close) OVER (PARTITION BY window_start, symbol ORDER BY ts, close) AS change
    FROM poll_bars
    WHERE valid
), measured AS (
    SELECT window_start, symbol, sum(volume)::BIGINT AS total_volume,
        sum(close - open) / (count(*) * 1e4) AS profit,
        sum(greatest(change, 0)) AS gains,
        sum(greatest(-change, 0)) AS losses
    FROM placed
    SEMI JOIN well_polled USING (window_start)
    GROUP BY ALL
)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, symbol, total_volume, profit,
    CASE WHEN gains = 0 THEN 0 ELSE 100 * gains / (gains + losses) END AS rsi,
    count(*) OVER (PARTITION BY window_start) AS qualifier_count
FROM measured
WHERE profit > 0 AND 3 * gains <= 7 * losses
QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY total_volume DESC, symbol) = 1
