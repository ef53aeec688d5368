SELECT poll_id, coalesce(bar_no, 0)::INTEGER AS bar_no, symbol, bar_time, price_data.*
FROM (SELECT DISTINCT poll_id FROM quote_responses)
LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY poll_id ORDER BY response_id) AS bar_no
    FROM newest_response_bars
    SEMI JOIN watchlists USING (poller_id, symbol)
) USING (poll_id)
