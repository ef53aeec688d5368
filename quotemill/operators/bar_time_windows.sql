-- 10-minute windows on bar time, every 5 minutes. Every other one makes up the tumbling windows.
SELECT time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(back) AS window_start,
    time_bucket(INTERVAL 5 MINUTE, ts) + to_minutes(10 - back) AS window_end,
    minute(time_bucket(INTERVAL 5 MINUTE, ts)) % 10 = back AS tumbling,
    symbol,
    count(*) AS bar_count,
    sum(close) / (count(close) * 1e4) AS avg_close,
    sum(open) / (count(open) * 1e4) AS avg_open,
    sum(close) * count(open) - sum(open) * count(close) AS profit_numerator,
    profit_numerator / (count(close) * count(open) * 1e4) AS profit,
    sum(close) * 1000000000000000 // count(close) AS exact_close,
    profit_numerator * 1000000000000000 // (count(close) * count(open)) AS exact_profit,
    sum(volume)::BIGINT AS total_volume,
    arg_min(open, ts) AS first_open,
    arg_max(close, ts) AS last_close
FROM $source, range(0, 10, 5) AS steps(back)
WHERE dated
GROUP BY 1, 2, 3, 4
