-- The bar that a poller keeps of each response; it lands with the last response of its poll.
SELECT b.* REPLACE (r.poll_id AS poll_id, r.landed_at AS landed_at), r.poller_id
FROM response_bars b
JOIN (
    SELECT *, max(fetched_at) OVER (PARTITION BY poll_id) AS landed_at FROM quote_responses
) r USING (response_id)
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY ts DESC) = 1
