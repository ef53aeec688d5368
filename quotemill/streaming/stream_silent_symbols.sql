SELECT symbol, landed_at AS last_heard_at, landed_at + INTERVAL 10 MINUTE AS alarm_at,
    lead(landed_at) OVER (PARTITION BY symbol ORDER BY landed_at) AS resumed_at
FROM (SELECT DISTINCT symbol, landed_at FROM poll_bars WHERE symbol IS NOT NULL)
QUALIFY coalesce(resumed_at, (SELECT max(landed_at) FROM poll_files)) > alarm_at
