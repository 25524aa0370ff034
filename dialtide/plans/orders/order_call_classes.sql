SELECT o.id, o.driver_id, o.order_week, o.outcome AS status,
       count(DISTINCT r.customer_crt_id) AS sessions,
       bool_or(r.channel = 'inbound') AS inbound,
       bool_or(r.channel = 'outbound') AS outbound,
       bool_or(r.ivr = 'none') AS direct,
       bool_or(r.ivr = 'none' AND r.channel = 'inbound') AS direct_in,
       bool_or(r.ivr = 'none' AND r.channel = 'outbound') AS direct_out
FROM {{finished_orders}} o
LEFT JOIN {{parsed_responses}} r ON r.order_id = o.id AND r.customer_crt_id IS NOT NULL
GROUP BY ALL
