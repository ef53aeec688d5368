WITH positions AS (
    SELECT symbol, sma_length,
        CASE WHEN count(*) OVER recent = sma_length AND close * sma_length > sum(close) OVER recent
            THEN lead(close) OVER in_time - close END AS earned
    FROM final_bars, (VALUES (5), (10), (20), (30)) AS lengths(sma_length)
    WINDOW in_time AS (PARTITION BY symbol, trade_date, sma_length ORDER BY ts),
        recent AS (in_time ROWS sma_length - 1 PRECEDING)
)
SELECT symbol, sma_length, count(earned) AS bars_held,
    coalesce(sum(earned), 0) / 1e4 AS total_profit,
    row_number() OVER (PARTITION BY symbol ORDER BY total_profit DESC, sma_length) = 1 AS is_best
FROM positions
GROUP BY symbol, sma_length
