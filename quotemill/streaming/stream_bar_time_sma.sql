SELECT time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(back) AS window_start,
    time_bucket(INTERVAL 5 MINUTE, ts) + to_minutes(10 - back) AS window_end,
    symbol,
    count(*) AS bar_count,
    sum(close) / (count(close) * 1e4) AS avg_closing_price
FROM poll_bars, range(0, 10, 5) AS steps(back)
WHERE dated AND delay BETWEEN 0 AND 600000000
GROUP BY 1, 2, 3
