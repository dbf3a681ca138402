-- The built-in edit distance counts bytes, so one edit is tested on code points: the two names have
-- to agree before and after one position.
WITH names AS (
    SELECT id, regexp_replace($ascii_lower(min(company_name)), '[^a-z0-9[:^ascii:]]', '', 'g')
        AS name
    FROM silver_clients
    WHERE company_name <> 'Unknown'
    GROUP BY id
    HAVING length(name) >= 5
), shortened AS (
    SELECT id, place, name[:place - 1] || name[place + 1:] AS name
    FROM (SELECT *, unnest(generate_series(1, length(name))) AS place FROM names)
), pairs AS (
    SELECT a.id AS a, b.id AS b, 0 AS distance FROM names AS a JOIN names AS b USING (name)
    UNION ALL SELECT a.id, b.id, 1 FROM shortened AS a JOIN names AS b USING (name)
    UNION ALL SELECT a.id, b.id, 1 FROM shortened AS a JOIN shortened AS b USING (name, place)
)
SELECT least(a, b) AS id_a, greatest(a, b) AS id_b, min(distance) AS distance
FROM pairs
WHERE a <> b
GROUP BY ALL
