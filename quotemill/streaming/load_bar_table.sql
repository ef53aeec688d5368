SELECT ts::DATE AS trade_date, symbol,
    count(*) AS bar_count,
    count(DISTINCT ts) AS minute_count,
    min(ts) AS first_ts,
    max(ts) AS last_ts,
    min(low) / 1e4 AS low,
    max(high) / 1e4 AS high,
    sum(volume)::BIGINT AS total_volume
FROM poll_bars
WHERE valid
GROUP BY ALL
