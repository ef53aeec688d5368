WITH accepted AS (
    SELECT * FROM poll_bars
    WHERE valid AND delay >= 0
    QUALIFY coalesce(ts > max(ts) OVER (
        PARTITION BY symbol ORDER BY landed_at, poll_id, pos
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
), readings AS (
    SELECT *,
        sum(greatest(change, 0)) OVER recent AS gains,
        sum(greatest(-change, 0)) OVER recent AS losses,
        CASE WHEN count(change) OVER recent < 9 THEN NULL
            WHEN 3 * gains > 7 * losses THEN 'overbought'
            WHEN gains = 0 OR 7 * gains < 3 * losses THEN 'oversold' END AS signal
    FROM (SELECT *, close - lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS change FROM accepted)
    WINDOW recent AS (PARTITION BY symbol ORDER BY ts ROWS 8 PRECEDING)
)
SELECT symbol, ts, signal,
    CASE WHEN gains = 0 THEN 0 ELSE 100 * gains / (gains + losses) END AS rsi,
    close / 1e4 AS close,
    landed_at
FROM readings
QUALIFY signal <> coalesce(lag(signal) OVER (PARTITION BY symbol ORDER BY ts), '')
