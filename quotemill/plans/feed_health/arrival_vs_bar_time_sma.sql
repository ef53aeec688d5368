WITH placed AS (
    SELECT symbol, timezone('America/New_York', timezone('UTC', landed_at)) AS clock,
        close AS by_arrival, NULL AS by_bar_time
    FROM archive_bars
    WHERE dated AND close IS NOT NULL
    UNION ALL
    SELECT symbol, ts, NULL, close FROM archive_bars WHERE dated AND close IS NOT NULL
)
SELECT time_bucket(INTERVAL 5 MINUTE, clock) - to_minutes(back) AS window_start,
    time_bucket(INTERVAL 5 MINUTE, clock) + to_minutes(10 - back) AS window_end,
    symbol,
    count(by_arrival) AS arrival_count,
    sum(by_arrival) / (arrival_count * 1e4) AS arrival_sma,
    count(by_bar_time) AS bar_time_count,
    sum(by_bar_time) / (bar_time_count * 1e4) AS bar_time_sma,
    (sum(by_arrival) * bar_time_count - sum(by_bar_time) * arrival_count)
        / (arrival_count * bar_time_count * 1e4) AS sma_difference
FROM placed, range(0, 10, 5) AS steps(back)
GROUP BY 1, 2, 3
