SELECT issue_v2, count(DISTINCT id) FILTER (escalated) AS escalate_count,
       count(DISTINCT id) AS total_count,
       nullif(sum(escalate_count) OVER (), 0) AS all_escalated, sum(total_count) OVER () AS all_details
FROM {{parsed_details}}
WHERE created_at + INTERVAL 330 MINUTE BETWEEN '2023-03-29' AND '2023-04-05'
GROUP BY issue_v2
