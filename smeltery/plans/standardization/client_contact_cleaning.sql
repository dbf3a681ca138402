SELECT *, email IS NOT NULL OR phone IS NOT NULL AS reachable
FROM (
    SELECT
        id,
        CASE WHEN mail SIMILAR TO '[^@ \t\n\r]+@[^@. \t\n\r]+(\.[^@. \t\n\r]+)+' THEN mail END
            AS email,
        CASE WHEN length(digits) BETWEEN 7 AND 15 THEN digits END AS phone,
        CASE WHEN line NOT IN ('', 'Unknown') THEN line END AS address
    FROM (
        SELECT
            id,
            trim($ascii_lower(email), E' \t\n\r') AS mail,
            regexp_replace(phone, '\D', '', 'g') AS digits,
            regexp_replace(trim(address, E' \t\n\r'), '[ \t\n\r]+', ' ', 'g') AS line
        FROM silver_clients
    )
)
