SELECT bar_minutes, symbol, time_bucket(to_minutes(bar_minutes), ts) AS period_start,
    arg_min(open, ts) / 1e4 AS open,
    max(high) / 1e4 AS high,
    min(low) / 1e4 AS low,
    arg_max(close, ts) / 1e4 AS close,
    sum(volume)::BIGINT AS volume,
    count(*) AS bar_count
FROM final_bars, (VALUES (5), (10), (60)) AS lengths(bar_minutes)
GROUP BY ALL
