SELECT id, geo_region_id, pickup_time,
       row_number() OVER (ORDER BY geo_region_id NULLS LAST, pickup_time DESC NULLS FIRST, id)
           AS sort_position
FROM delivery_orders
