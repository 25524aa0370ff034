SELECT id AS driver_id,
       (SELECT count(*) FROM delivery_orders o WHERE o.driver_id = d.id AND status = 4)
           AS completed_orders,
       (SELECT count(*) FROM delivery_orders o WHERE o.driver_id = d.id AND status = 5)
           AS cancelled_orders,
       (SELECT count(DISTINCT r.id) FROM caller_responses r
        WHERE r.driver_id = d.id AND order_id IS NOT NULL) AS or_calls,
       (SELECT count(DISTINCT r.id) FROM caller_responses r
        WHERE r.driver_id = d.id AND order_id IS NULL) AS nor_calls
FROM drivers d
WHERE is_test IS NOT TRUE AND NOT on_test_list
