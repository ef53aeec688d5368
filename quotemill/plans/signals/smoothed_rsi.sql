WITH RECURSIVE changes AS MATERIALIZED (
    SELECT symbol, ts, row_number() OVER in_time AS bar_no,
        (close - lag(close) OVER in_time) / 1e4 AS change
    FROM final_bars
    WINDOW in_time AS (PARTITION BY symbol ORDER BY ts)
), smoothed AS (
    SELECT symbol, max(ts) AS ts, max(bar_no) AS bar_no,
        sum(greatest(change, 0)) / 10 AS avg_gain,
        sum(greatest(-change, 0)) / 10 AS avg_loss
    FROM changes
    WHERE bar_no <= 11
    GROUP BY symbol
    HAVING count(*) = 11
    UNION ALL
    SELECT c.symbol, c.ts, c.bar_no,
        (9 * avg_gain + greatest(change, 0)) / 10,
        (9 * avg_loss + greatest(-change, 0)) / 10
    FROM smoothed s
    JOIN changes c ON c.symbol = s.symbol AND c.bar_no = s.bar_no + 1
)
SELECT symbol, ts, avg_gain, avg_loss,
    CASE WHEN avg_gain = 0 THEN 0 ELSE 100 * avg_gain / (avg_gain + avg_loss) END AS rsi
FROM smoothed
