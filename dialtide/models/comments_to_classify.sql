SELECT DISTINCT id, nullif(lower(trim(split_part(issue_v2, ';', 1), ' ')), '') AS recorded_issue
FROM {{parsed_details}}
WHERE ticket_comment <> ''
  AND (recorded_issue IS NULL OR created_at + INTERVAL 330 MINUTE >= '2023-03-20')
