SELECT response_id, r.symbol, fetched_at, ts, close / 1e4 AS close, landed_at
FROM (SELECT * FROM quote_responses ANTI JOIN newest_response_bars USING (response_id)) r
LEFT JOIN (SELECT * FROM archive_bars WHERE valid AND delay >= 0) b
    ON b.symbol = r.symbol AND b.landed_at <= r.fetched_at
QUALIFY row_number() OVER (
    PARTITION BY response_id ORDER BY ts DESC, landed_at DESC, b.poll_id DESC, pos DESC
) = 1
