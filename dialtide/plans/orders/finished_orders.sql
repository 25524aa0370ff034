SELECT *, make_timestamp((pickup_time + 19800) * 1000000)::DATE AS day,
       date_trunc('week', day)::DATE AS order_week,
       CASE WHEN status = 4 THEN 'completed'
            WHEN cancel_reason_id IS NULL OR cancel_reason_id IN (68, 70, 79, 80)
                THEN 'cancelled with attribution'
            ELSE 'cancelled without attribution' END AS outcome
FROM delivery_orders
WHERE order_type = 0 AND status IN (4, 5) AND pickup_time IS NOT NULL
