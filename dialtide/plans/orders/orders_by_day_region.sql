SELECT day, g.id AS reg, g.name AS gname, count(DISTINCT order_id) AS total_order,
       count(DISTINCT order_id) FILTER (status = 4) AS completed_order,
       count(DISTINCT order_id) FILTER (status = 5) AS cancelled_order
FROM {{recent_orders}} o
JOIN geo_regions g ON g.id = o.geo_region_id
GROUP BY ALL
