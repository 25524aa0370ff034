SELECT table_name, date, count(*) AS row_count, sum(control)::BIGINT AS control_total
FROM (
    SELECT 'funnel' AS table_name, date, total_requests AS control FROM {{callback_funnel}}
    UNION ALL SELECT 'turnaround', date, first_dialed_tat FROM {{callback_turnaround}}
    UNION ALL SELECT 'attempts', date, connected_attempts FROM {{attempts_to_connect}}
)
GROUP BY ALL
