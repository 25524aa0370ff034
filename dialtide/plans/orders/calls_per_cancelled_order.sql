WITH last_legs AS (
    SELECT id, customer_crt_id FROM {{all_legs}}
    QUALIFY created_at = max(created_at) OVER (PARTITION BY customer_crt_id)
)
SELECT *, ((200 * total_calls + total_orders) // nullif(2 * total_orders, 0)) / 100 AS call_per_orders
FROM (
    SELECT c.name, o.order_week, count(DISTINCT r.order_id) AS total_orders,
           count(DISTINCT l.id) AS total_calls
    FROM {{finished_orders}} o
    LEFT JOIN cancel_reasons c ON c.id = o.cancel_reason_id
    LEFT JOIN caller_responses r ON r.order_id = o.id
    LEFT JOIN last_legs l ON l.customer_crt_id = r.customer_crt_id
    WHERE o.status = 5 AND o.order_week BETWEEN '2023-03-06' AND '2023-03-27'
    GROUP BY ALL
)
