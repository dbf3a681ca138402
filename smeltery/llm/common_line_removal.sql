WITH texts AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
numbered AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM texts
),
lines AS (
    SELECT *, regexp_replace($ascii_lower(line), '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g') AS key
    FROM numbered
),
common AS (
    SELECT key, true AS dropped
    FROM lines
    WHERE key <> ''
    GROUP BY key
    HAVING count(DISTINCT doc_id) >= 10
)
SELECT
    doc_id,
    count(*) AS n_lines,
    count(dropped) AS n_dropped,
    sha256(
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (dropped IS NULL), '')
    ) AS kept_sha256
FROM lines
LEFT JOIN common USING (key)
GROUP BY doc_id
