WITH RECURSIVE people AS (
    SELECT id, $ascii_lower(trim(email, ' ')) AS email, regexp_replace(phone, '\D', '', 'g')
        AS phone
    FROM employees
    WHERE NOT $missing(id)
), contacts AS (
    SELECT *
    FROM (
        SELECT id, 'email' AS kind, email AS contact FROM people WHERE contains(email, '@')
        UNION
        SELECT id, 'phone', phone FROM people WHERE length(phone) >= 7
    )
    QUALIFY count(*) OVER (PARTITION BY kind, contact) <= 10
), reached (id, other) AS (
    SELECT id, id FROM people
    UNION
    SELECT reached.id, b.id
    FROM reached
    JOIN contacts AS a ON a.id = other
    JOIN contacts AS b USING (kind, contact)
)
SELECT id, min(other) AS person_id, count(*) AS cluster_size FROM reached GROUP BY id
