SELECT DISTINCT id, customer_crt_id, response_ts, geo_region_id, vehicle_id, is_test_driver
FROM {{placed_responses}}
