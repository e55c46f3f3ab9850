SELECT out_type, count(*) AS frequency
FROM ({{legal_deliveries}})
GROUP BY ALL
HAVING out_type IS NOT NULL
