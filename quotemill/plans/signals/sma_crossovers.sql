SELECT symbol, ts, CASE WHEN above THEN 'buy' ELSE 'sell' END AS signal,
    b.close / 1e4 AS close, total / 1e5 AS sma
FROM (
    SELECT *, sum(close) OVER recent AS total, close * 10 > total AS above
    FROM final_bars
    WINDOW recent AS (PARTITION BY symbol, trade_date ORDER BY ts ROWS 9 PRECEDING)
    QUALIFY count(*) OVER recent = 10 AND close * 10 <> total
) b
QUALIFY above <> lag(above) OVER (PARTITION BY symbol, trade_date ORDER BY ts)
