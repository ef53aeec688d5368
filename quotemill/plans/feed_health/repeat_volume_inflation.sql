WITH raw AS (
    SELECT window_start, sum(volume)::BIGINT AS raw_volume,
        first(symbol ORDER BY volume DESC, symbol) AS raw_pick
    FROM (
        SELECT time_bucket(INTERVAL 10 MINUTE, ts) AS window_start, symbol, sum(volume) AS volume
        FROM archive_bars
        WHERE valid
        GROUP BY ALL
    )
    GROUP BY ALL
), clean AS (
    SELECT window_start, window_end, sum(total_volume)::BIGINT AS clean_volume,
        first(symbol ORDER BY total_volume DESC, symbol) AS clean_pick
    FROM final_windows
    WHERE tumbling
    GROUP BY ALL
)
SELECT window_start, window_end, raw_volume, clean_volume, raw_pick, clean_pick,
    raw_pick <> clean_pick AS pick_changed
FROM raw
JOIN clean USING (window_start)
