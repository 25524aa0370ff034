SELECT o.order_week, o.outcome AS status, o.id, c.name, c.id AS reason_id
FROM {{finished_orders}} o
LEFT JOIN caller_responses r ON r.order_id = o.id
LEFT JOIN cancel_reasons c ON c.id = o.cancel_reason_id AND c.id NOT IN (68, 70, 79, 80)
WHERE o.driver_id IS NULL AND o.order_week = '2023-03-27'
