SELECT id, CASE WHEN is_test AND on_test_list THEN 'both' WHEN is_test THEN 'flag'
                ELSE 'list' END AS known_by,
       vehicle_id, geo_region_id,
       (SELECT count(*) FROM delivery_orders o WHERE o.driver_id = d.id) AS total_orders,
       (SELECT count(DISTINCT r.id) FROM caller_responses r WHERE r.driver_id = d.id) AS total_calls,
       (SELECT max(response_ts) FROM caller_responses r WHERE r.driver_id = d.id) AS last_call_at
FROM drivers d
WHERE is_test OR on_test_list
