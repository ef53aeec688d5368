SELECT poller_id, date_trunc('hour', fetched_at) AS fetch_hour,
    CASE WHEN body IS NULL THEN 'no_body' WHEN members IS NULL THEN 'broken'
        WHEN series IS NULL THEN 'no_series' WHEN ts IS NULL THEN 'no_bar'
        ELSE 'bar' END AS outcome,
    count(*) AS response_count,
    count(DISTINCT symbol) AS symbol_count
FROM parsed_responses
LEFT JOIN (SELECT response_id, ts FROM newest_response_bars) USING (response_id)
GROUP BY ALL
