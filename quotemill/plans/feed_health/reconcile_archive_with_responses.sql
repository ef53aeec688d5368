WITH compared AS (
    SELECT symbol, trade_date, ts, a.close AS archived, r.close AS served,
        [a.open, a.high, a.low, a.close, a.volume]
            = [r.open, r.high, r.low, r.close, r.volume] AS same,
        r.volume - a.volume AS more_volume
    FROM final_bars a
    FULL JOIN final_response_bars r USING (symbol, trade_date, ts)
)
SELECT symbol, trade_date,
    count(served - archived) FILTER (same) AS matching,
    count(served - archived) FILTER (NOT same) AS differing,
    count(*) FILTER (served IS NULL) AS archive_only,
    count(*) FILTER (archived IS NULL) AS response_only,
    max(abs(served - archived)) / 1e4 AS max_close_difference,
    sum(more_volume)::BIGINT AS volume_difference
FROM compared
JOIN (
    SELECT symbol, trade_date, min(ts) AS first_ts, max(ts) AS last_ts
    FROM final_response_bars
    GROUP BY ALL
) USING (symbol, trade_date)
WHERE ts BETWEEN first_ts AND last_ts
GROUP BY ALL
