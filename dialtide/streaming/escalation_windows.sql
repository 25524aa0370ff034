SELECT time_bucket(INTERVAL 15 MINUTE, created_at) - to_minutes(minutes_back) AS window_start,
       issue_v2, count(DISTINCT id) AS total_count,
       count(DISTINCT id) FILTER (escalated) AS escalate_count
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM {{parsed_details}})
GROUP BY ALL
