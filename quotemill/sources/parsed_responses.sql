-- Responses with their top-level members, and the first of them that names a series.
SELECT *, list_filter(members, lambda m: starts_with(m.key, 'Time'))[1] AS series
FROM (
    SELECT *,
        CASE WHEN json_valid(body) THEN
            CASE WHEN json_type(body) = 'OBJECT'
                THEN map_entries(body::JSON::MAP(VARCHAR, JSON)) END
        END AS members
    FROM quote_responses
)
