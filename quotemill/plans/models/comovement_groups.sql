WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([symbol_a, symbol_b]) AS one, unnest([symbol_b, symbol_a]) AS other
    FROM watchlist_correlations
    WHERE correlation >= 0.6
), reach AS (
    SELECT symbol, symbol AS reached FROM watchlists
    UNION
    SELECT symbol, other FROM reach JOIN links ON one = reached
)
SELECT symbol, min(reached) AS group_symbol, count(DISTINCT reached) AS group_size
FROM reach
GROUP BY symbol
