WITH texts AS (
    SELECT
        doc_id,
        regexp_extract_all($ascii_lower(text), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
items AS (
    SELECT
        item_id,
        regexp_extract_all($ascii_lower(text), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
        least(len(words), 13) AS n
    FROM benchmark
    WHERE len(words) > 0
),
windows AS (
    SELECT item_id, unnest([words[i:i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS passage
    FROM items
),
passages AS (
    SELECT
        doc_id,
        n,
        unnest(range(1, len(words) - n + 2)) AS start,
        unnest([words[i:i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS passage
    FROM texts, (SELECT DISTINCT n FROM items)
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + n)) AS place
    FROM passages
    JOIN windows USING (passage)
)
SELECT
    doc_id,
    n_words,
    count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, coalesce(len(words), 0) AS n_words FROM texts)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
