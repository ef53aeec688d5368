WITH asked AS (
    SELECT response_id, poll_id, poller_id,
        min(response_id) OVER one_round AS round_id, max(fetched_at) OVER one_round AS landed_at
    FROM (
        SELECT *,
            row_number() OVER (PARTITION BY poller_id ORDER BY fetched_at, response_id)
            - row_number() OVER (PARTITION BY poller_id, poll_id ORDER BY fetched_at, response_id)
                AS others_before
        FROM quote_responses
    )
    WINDOW one_round AS (PARTITION BY poller_id, poll_id, others_before)
)
SELECT round_id, poll_id, poller_id, landed_at, coalesce(bar_no, 0)::INTEGER AS bar_no,
    symbol, bar_time, price_data.*
FROM (SELECT DISTINCT * EXCLUDE (response_id) FROM asked)
LEFT JOIN (
    SELECT round_id, symbol, bar_time, price_data,
        row_number() OVER (PARTITION BY round_id ORDER BY response_id) AS bar_no
    FROM newest_response_bars
    SEMI JOIN watchlists USING (poller_id, symbol)
    JOIN asked USING (response_id)
) USING (round_id)
