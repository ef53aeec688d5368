WITH placed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) + to_minutes(ahead) AS window_end
    FROM poll_bars, (VALUES (5), (10)) AS steps(ahead)
    WHERE dated AND delay >= 0
), closings AS (
    SELECT w.window_end, min(b.landed_at) AS closed_at
    FROM (SELECT DISTINCT window_end FROM placed) w
    LEFT JOIN (SELECT ts, min(landed_at) AS landed_at FROM placed GROUP BY ts) b
        ON b.ts >= w.window_end
    GROUP BY ALL
)
SELECT window_end - INTERVAL 10 MINUTE AS window_start, window_end, symbol, closed_at,
    count(*) FILTER (in_time) AS bar_count,
    sum(close) FILTER (in_time) / (count(close) FILTER (in_time) * 1e4) AS avg_closing_price,
    count(*) FILTER (NOT in_time) AS dropped_bars
FROM (
    SELECT *, closed_at IS NULL OR landed_at <= closed_at AS in_time
    FROM placed
    JOIN closings USING (window_end)
)
GROUP BY ALL
