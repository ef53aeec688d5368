-- The index over the last ten closes, for each symbol and date from its tenth bar on.
SELECT *,
    CASE WHEN gains = 0 THEN 0 ELSE 100 * gains / (gains + losses) END AS rsi,
    CASE WHEN 3 * gains > 7 * losses THEN 'overbought'
        WHEN gains = 0 OR 7 * gains < 3 * losses THEN 'oversold' ELSE 'neutral' END AS signal
FROM (
    SELECT *,
        sum(greatest(change, 0)) OVER recent AS gains,
        sum(greatest(-change, 0)) OVER recent AS losses
    FROM (
        SELECT symbol, trade_date, ts, close,
            close - lag(close) OVER in_time AS change,
            row_number() OVER in_time AS bar_no,
            lead(ts) OVER in_time IS NULL AS is_last
        FROM final_bars
        WINDOW in_time AS (PARTITION BY symbol, trade_date ORDER BY ts)
    )
    WINDOW recent AS (PARTITION BY symbol, trade_date ORDER BY ts ROWS 8 PRECEDING)
)
WHERE bar_no >= 10
