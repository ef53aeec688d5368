WITH RECURSIVE texts AS MATERIALIZED (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^ \t-\r]+'
    ) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 4], ' ')
                                    FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT doc_id, partner
    FROM (SELECT a.doc_id, b.doc_id AS partner, count(*) AS common
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes USING (doc_id) JOIN sizes theirs(partner, n_theirs) USING (partner)
    WHERE 100 * common >= 75 * (n_shingles + n_theirs - common)
), reached AS (
    SELECT doc_id, doc_id AS root FROM documents
    UNION
    SELECT partner, root FROM reached JOIN links USING (doc_id) WHERE root < partner
)
SELECT doc_id, n_shingles, min(root) AS component_id, min(root) = doc_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
