SELECT grouping(order_week, geo_region_id, vehicle_name)::INT AS level,
       order_week, geo_region_id, vehicle_name,
       count(DISTINCT o.id) AS total_orders,
       count(DISTINCT r.order_id) AS orders_with_calls,
       count(DISTINCT r.order_id) / count(DISTINCT o.id) AS contact_rate,
       count(DISTINCT r.customer_crt_id) AS sessions
FROM (
    SELECT *, CASE WHEN vehicle_id IS NULL THEN 'ND' WHEN vehicle_id = 97 THEN '2w'
                   ELSE 'Trucks' END AS vehicle_name
    FROM {{finished_orders}}
) o
LEFT JOIN caller_responses r ON r.order_id = o.id AND r.customer_crt_id IS NOT NULL
GROUP BY CUBE (order_week, geo_region_id, vehicle_name)
HAVING count(*) > 0
