WITH payers AS (
    SELECT r.customer_crt_id, min(o.id) AS order_id, min(d.id) AS driver_id
    FROM caller_responses r
    LEFT JOIN delivery_orders o ON o.id = r.order_id
    LEFT JOIN drivers d ON d.id = r.driver_id
    GROUP BY ALL
), entries AS (
    SELECT l.created_at + INTERVAL 330 MINUTE AS local_time,
           if(o.id IS NULL, d.geo_region_id, o.geo_region_id) AS geo_region_id,
           if(o.id IS NULL, d.vehicle_id, o.vehicle_id) AS vehicle_id,
           CASE WHEN o.id IS NOT NULL THEN 'order' WHEN d.id IS NOT NULL THEN 'driver'
                ELSE 'other' END AS kind,
           coalesce(l.talk_time, 0) + coalesce(l.hold_time, 0) AS ms
    FROM disposed_calls l
    LEFT JOIN payers p ON p.customer_crt_id = l.customer_crt_id
    LEFT JOIN delivery_orders o ON o.id = p.order_id
    LEFT JOIN drivers d ON d.id = p.driver_id
    UNION ALL
    SELECT day, geo_region_id, vehicle_id, 'completed', 0
    FROM {{finished_orders}}
    WHERE status = 4 AND deleted_at IS NULL
)
SELECT date_trunc('month', local_time)::DATE AS month, geo_region_id,
       CASE WHEN vehicle_id = 97 THEN '2w' WHEN vehicle_id <> 97 THEN 'Trucks' ELSE 'ND' END
           AS vehicle_name,
       sum(if(kind = 'order', ms, 0)) / 1000 AS order_seconds,
       sum(if(kind = 'driver', ms, 0)) / 1000 AS driver_seconds,
       sum(if(kind = 'other', ms, 0)) / 1000 AS other_seconds,
       count(*) FILTER (kind = 'completed') AS completed_orders,
       sum(ms) / 1000 / nullif(completed_orders, 0) AS seconds_per_order
FROM entries
GROUP BY 1, 2, 3
