SELECT id AS order_id, geo_region_id, vehicle_id, pickup_time
FROM delivery_orders
ORDER BY id
LIMIT 10
