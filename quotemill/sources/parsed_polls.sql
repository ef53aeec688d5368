-- Poll files with their bars as a list of JSON objects, or null if the file isn't intact.
SELECT * EXCLUDE (elements),
    CASE WHEN len(list_filter(elements, lambda e: json_type(e) IS DISTINCT FROM 'OBJECT')) = 0
        THEN elements END AS bars
FROM (
    SELECT *,
        CASE WHEN json_valid(file_text) THEN
            CASE WHEN json_type(file_text) = 'ARRAY' THEN json_extract(file_text, '$[*]') END
        END AS elements
    FROM poll_files
)
