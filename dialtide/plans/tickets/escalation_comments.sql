SELECT issue_v2, ticket_comment
FROM {{parsed_details}}
WHERE escalated AND issue_v2 IS NOT NULL
  AND created_at + INTERVAL 330 MINUTE BETWEEN '2023-03-31' AND '2023-04-05'
QUALIFY count(DISTINCT id) OVER (PARTITION BY issue_v2) > 500
ORDER BY issue_v2
