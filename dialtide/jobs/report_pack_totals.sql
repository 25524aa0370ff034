SELECT report, period, label, sum(amount)::BIGINT AS total
FROM (
    SELECT 'daily_call_volume' AS report, day AS period, 'calls' AS label, total_calls AS amount
    FROM {{daily_call_volume}}
    UNION ALL
    SELECT 'callback_requests', date, 'requests', 1 FROM {{callback_requests}}
    UNION ALL
    SELECT 'weekly_contact_rate', order_week, status, total_orders FROM {{weekly_contact_rate}}
    UNION ALL
    SELECT 'driverless_orders', order_week, status, if(reason_id IS NULL, 0, 1)
    FROM {{driverless_orders}}
    UNION ALL
    SELECT 'ticket_resolution', month, flag, tickets * met
    FROM {{ticket_resolution}}
    UNPIVOT (met FOR flag IN (resolved_in_four_hours, resolved_in_a_day, resolved_in_2_day, fcr))
)
GROUP BY ALL
