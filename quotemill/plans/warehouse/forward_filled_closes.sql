WITH grid AS (
    SELECT symbol, trade_date, unnest(generate_series(min(ts), max(ts), INTERVAL 1 MINUTE)) AS ts
    FROM final_bars
    GROUP BY symbol, trade_date
), filled AS (
    SELECT g.*, b.close, b.volume, date_diff('minute', b.ts, g.ts)::INTEGER AS age_minutes
    FROM grid g
    ASOF JOIN final_bars b ON b.symbol = g.symbol AND g.ts >= b.ts
)
SELECT symbol, ts, f.close / 1e4 AS close,
    CASE WHEN age_minutes = 0 THEN volume ELSE 0 END AS volume,
    age_minutes,
    sum(f.close) OVER recent / (count(*) OVER recent * 1e4) AS sma
FROM filled f
WHERE age_minutes < 10
WINDOW recent AS (PARTITION BY symbol, trade_date ORDER BY ts RANGE INTERVAL 9 MINUTE PRECEDING)
