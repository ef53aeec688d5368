SELECT *, count(*) OVER (PARTITION BY poller_id, window_end) AS symbol_count
FROM (
    SELECT poller_id, time_bucket(INTERVAL 10 MINUTE, landed_at) AS window_start,
        time_bucket(INTERVAL 10 MINUTE, landed_at) + INTERVAL 10 MINUTE AS window_end,
        symbol,
        sum(volume)::BIGINT AS total_volume
    FROM poll_bars
    SEMI JOIN watchlists USING (poller_id, symbol)
    GROUP BY 1, 2, 3, 4
)
QUALIFY row_number() OVER (
    PARTITION BY poller_id, window_end ORDER BY total_volume DESC NULLS LAST, symbol
) = 1
