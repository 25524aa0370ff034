SELECT v.display_name AS vname, count(DISTINCT order_id) AS total_count,
       count(DISTINCT order_id) FILTER (status = 4) AS completed_order,
       count(DISTINCT order_id) FILTER (status = 5) AS cancelled_order
FROM {{recent_orders}} o
JOIN vehicles v ON v.id = o.vehicle_id
GROUP BY ALL
