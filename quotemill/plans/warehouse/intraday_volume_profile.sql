SELECT *, avg_volume / nullif(sum(avg_volume) OVER (PARTITION BY symbol), 0) AS volume_share
FROM (
    SELECT symbol, strftime(time_bucket(INTERVAL 10 MINUTE, ts), '%H:%M') AS slot,
        count(DISTINCT trade_date) AS day_count,
        sum(volume)::BIGINT AS total_volume,
        total_volume / day_count AS avg_volume
    FROM final_bars
    WHERE in_session
    GROUP BY 1, 2
)
