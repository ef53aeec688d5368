WITH checked AS (
    SELECT poller_id, symbol, poll_id, landed_at,
        list_contains(list_transform(bars, lambda bar: bar ->> 'symbol'), symbol) AS delivered
    FROM (SELECT DISTINCT poller_id, symbol FROM watchlists)
    LEFT JOIN (SELECT * FROM parsed_polls WHERE bars IS NOT NULL) USING (poller_id)
), stretches AS (
    SELECT *, count(*) FILTER (NOT delivered) OVER (PARTITION BY poller_id, symbol, stretch) AS misses
    FROM (
        SELECT *,
            count(*) FILTER (delivered) OVER (
                PARTITION BY poller_id, symbol ORDER BY landed_at, poll_id
            ) AS stretch
        FROM checked
    )
)
SELECT poller_id, symbol, count(poll_id) AS poll_count,
    count(*) FILTER (delivered) AS delivered_count,
    max(misses) AS longest_miss,
    max(landed_at) FILTER (delivered) AS last_delivered_at
FROM stretches
GROUP BY ALL
