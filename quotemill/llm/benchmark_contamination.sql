WITH texts AS MATERIALIZED (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[a-z0-9[:^ascii:]]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents
          UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
), windows AS MATERIALIZED (
    SELECT doc_id, item_id, len(words) AS n_words, width,
           unnest(range(1, len(words) - width + 2)) AS place,
           unnest([array_to_string(words[i:i + width - 1], ' ')
                   FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts
    JOIN (SELECT DISTINCT least(len(words), 13) AS width FROM texts WHERE doc_id IS NULL)
      ON width BETWEEN 1 AND len(words)
), hits AS (
    SELECT doc.doc_id, item.item_id, unnest(range(doc.place, doc.place + doc.width)) AS place
    FROM windows doc JOIN windows item USING (phrase)
    WHERE doc.doc_id IS NOT NULL AND item.doc_id IS NULL AND item.width = least(item.n_words, 13)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
