WITH rankings AS (
    SELECT is_old, analysis, window_start, window_end, symbol,
        CASE analysis WHEN 'sma' THEN avg_close WHEN 'mps' THEN profit ELSE total_volume END
            AS metric,
        row_number() OVER (
            PARTITION BY is_old, analysis, window_end
            ORDER BY CASE analysis WHEN 'sma' THEN exact_close WHEN 'mps' THEN exact_profit
                ELSE total_volume END DESC, symbol
        )::INTEGER AS rank
    FROM (
        SELECT *, true AS is_old FROM final_windows UNION ALL SELECT *, false FROM restated_windows
    ), unnest(['sma', 'mps', 'hvt']) AS analyses(analysis)
    WHERE tumbling OR analysis <> 'hvt'
)
SELECT analysis, window_start, window_end, symbol,
    was.metric AS old_metric, was.rank AS old_rank, now.metric, now.rank
FROM (FROM rankings WHERE NOT is_old) AS now
LEFT JOIN (FROM rankings WHERE is_old) AS was USING (analysis, window_start, window_end, symbol)
