-- All four analyses on arrival time, ranked. Windows with too few polls are still included.
SELECT *,
    CASE analysis WHEN 'sma' THEN avg_close WHEN 'mps' THEN profit WHEN 'rsi' THEN rsi
        ELSE total_volume END AS metric,
    row_number() OVER (
        PARTITION BY analysis, window_start
        ORDER BY CASE analysis WHEN 'sma' THEN exact_close WHEN 'mps' THEN exact_profit
            WHEN 'rsi' THEN exact_rsi ELSE total_volume END DESC NULLS LAST, symbol
    )::INTEGER AS rank
FROM (
    SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, symbol,
        count(*) AS bar_count,
        sum(close) / (count(close) * 1e4) AS avg_close,
        sum(open) / (count(open) * 1e4) AS avg_open,
        sum(close) * count(open) - sum(open) * count(close) AS profit_numerator,
        profit_numerator / (count(close) * count(open) * 1e4) AS profit,
        sum(greatest(change, 0)) AS gains,
        sum(greatest(-change, 0)) AS losses,
        CASE WHEN gains = 0 THEN 0 ELSE 100 * gains / (gains + losses) END AS rsi,
        sum(volume)::BIGINT AS total_volume,
        sum(close) * 1000000000000000 // count(close) AS exact_close,
        profit_numerator * 1000000000000000 // (count(close) * count(open)) AS exact_profit,
        gains * 100000000000000000000 // greatest(gains + losses, 1) AS exact_rsi
    FROM (
        SELECT *,
            close - lag(close) OVER (
                PARTITION BY window_start, symbol ORDER BY bar_time NULLS FIRST, close NULLS FIRST
            ) AS change
        FROM (
            SELECT date_trunc('minute', landed_at) - to_minutes(back) AS window_start,
                symbol, bar_time, open, close, volume
            FROM $source, range(10) AS steps(back)
            WHERE symbol IS NOT NULL
        )
    )
    GROUP BY 1, 2, 3
)
JOIN (VALUES ('sma', 5), ('mps', 5), ('rsi', 1), ('hvt', 10)) AS analyses(analysis, step)
    ON minute(window_start) % step = 0
