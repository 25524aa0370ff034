SELECT r.*, if(o.id IS NULL, d.geo_region_id, o.geo_region_id) AS geo_region_id,
       if(o.id IS NULL, d.vehicle_id, o.vehicle_id) AS vehicle_id,
       coalesce(d.is_test OR d.on_test_list, false) AS is_test_driver
FROM {{parsed_responses}} r
LEFT JOIN delivery_orders o ON o.id = r.order_id
LEFT JOIN drivers d ON d.id = r.driver_id
