SELECT flag, count(*) AS column_count, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM quality_report
GROUP BY flag
