WITH RECURSIVE possible AS MATERIALIZED (
    -- The trade that would follow from buying at each oversold bar.
    SELECT e.symbol, e.trade_date, e.ts AS entry_ts, e.close AS bought, min(x.ts) AS exit_ts,
        arg_min(x.close, x.ts) AS sold, arg_min(x.signal, x.ts) AS exit_signal
    FROM daily_rsi e
    JOIN daily_rsi x ON x.symbol = e.symbol AND x.trade_date = e.trade_date AND x.ts > e.ts
    WHERE e.signal = 'oversold'
        AND (x.close * 100 <= e.close * 99 OR x.signal = 'overbought' OR x.is_last)
    GROUP BY ALL
), made AS (
    SELECT * FROM possible
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY entry_ts) = 1
    UNION ALL
    SELECT p.*
    FROM made m
    JOIN possible p ON p.symbol = m.symbol AND p.trade_date = m.trade_date AND p.entry_ts > m.exit_ts
    QUALIFY row_number() OVER (PARTITION BY p.symbol, p.trade_date ORDER BY p.entry_ts) = 1
)
SELECT symbol, entry_ts, bought / 1e4 AS entry_price, exit_ts, sold / 1e4 AS exit_price,
    CASE WHEN sold * 100 <= bought * 99 THEN 'stop'
        WHEN exit_signal = 'overbought' THEN 'overbought' ELSE 'day_end' END AS exit_reason,
    (sold - bought) / 1e4 AS profit
FROM made
