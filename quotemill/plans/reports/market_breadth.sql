SELECT *,
    (sum(advancers - decliners) OVER (
        PARTITION BY window_start::DATE ORDER BY window_start
    ))::BIGINT AS breadth_line
FROM (
    SELECT window_start, window_end,
        count(*) FILTER (profit > 0) AS advancers,
        count(*) FILTER (profit < 0) AS decliners,
        count(*) FILTER (profit = 0) AS unchanged,
        coalesce(sum(total_volume) FILTER (profit > 0), 0)::BIGINT AS up_volume,
        coalesce(sum(total_volume) FILTER (profit < 0), 0)::BIGINT AS down_volume
    FROM final_windows
    WHERE tumbling
    GROUP BY ALL
)
