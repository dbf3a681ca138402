WITH RECURSIVE links (a, b) AS (
    SELECT id_a, id_b FROM client_name_matches UNION ALL SELECT id_b, id_a FROM client_name_matches
), reached (id, other) AS (
    SELECT id, id FROM silver_clients
    UNION
    SELECT id, b FROM reached JOIN links ON a = other
)
SELECT id, min(other) AS company_id, count(*) AS cluster_size FROM reached GROUP BY id
