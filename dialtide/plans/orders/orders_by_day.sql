SELECT day, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT order_id) FILTER (status = 4) AS completed_orders,
       count(DISTINCT order_id) FILTER (status = 5) AS cancelled_orders
FROM {{recent_orders}}
GROUP BY ALL
