SELECT issue_v2, ticket_comment
FROM {{parsed_details}} d JOIN sf_cases c ON c.id = d.case_cc_id
WHERE escalated AND issue_v2 IS NOT NULL
  AND c.created_at + INTERVAL 330 MINUTE BETWEEN '2023-03-31' AND '2023-04-04'
QUALIFY count(DISTINCT c.id) OVER (PARTITION BY issue_v2) > 1000
ORDER BY issue_v2
