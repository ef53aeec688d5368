SELECT event_type AS symbol, date_trunc('hour', e.ts) AS ts,
    first(value ORDER BY e.ts, event_id, value) AS open,
    max(value) AS high,
    min(value) AS low,
    last(value ORDER BY e.ts, event_id, value) AS close,
    sum(CASE WHEN json_valid(props) THEN
        CASE WHEN json_type(props, '$.k') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(props ->> 'k' AS BIGINT) END
    END)::BIGINT AS volume,
    count(*) AS tick_count
FROM events e
WHERE event_type IS NOT NULL AND e.ts IS NOT NULL AND isfinite(value)
GROUP BY 1, 2
