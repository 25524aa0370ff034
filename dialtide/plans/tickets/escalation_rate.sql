SELECT count(DISTINCT id) FILTER (escalated) / nullif(count(DISTINCT id), 0) AS escalation_rate
FROM {{parsed_details}}
WHERE created_at + INTERVAL 330 MINUTE BETWEEN '2023-03-31' AND '2023-04-05'
