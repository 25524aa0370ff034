SELECT source_table, source_column, count(*) FILTER (is_row) AS total_rows,
       count(*) FILTER (is_row AND value IS NULL) AS null_rows,
       count(value) FILTER (found IS NOT TRUE) AS orphan_rows,
       count(DISTINCT value) FILTER (found IS NOT TRUE) AS orphan_keys
FROM (
    VALUES (1, 'caller_responses', 'order_id'), (2, 'caller_responses', 'driver_id'),
           (3, 'delivery_orders', 'driver_id'), (4, 'delivery_orders', 'vehicle_id'),
           (5, 'delivery_orders', 'geo_region_id'), (6, 'delivery_orders', 'cancel_reason_id'),
           (7, 'outbound_request_logs', 'source_id'),
           (8, 'outbound_call_dispositions', 'outbound_request_log_id'),
           (9, 'outbound_call_dispositions', 'disposition_id'),
           (10, 'sf_case_cc_details', 'case_cc_id'), (11, 'sf_cases', 'crn')
) links (link, source_table, source_column)
LEFT JOIN (
    SELECT *, true AS is_row FROM (
        SELECT 1 AS link, order_id::TEXT AS value, order_id IN (SELECT id FROM delivery_orders) AS found
        FROM caller_responses
        UNION ALL SELECT 2, driver_id::TEXT, driver_id IN (SELECT id FROM drivers)
        FROM caller_responses
        UNION ALL SELECT 3, driver_id::TEXT, driver_id IN (SELECT id FROM drivers)
        FROM delivery_orders
        UNION ALL SELECT 4, vehicle_id::TEXT, vehicle_id IN (SELECT id FROM vehicles)
        FROM delivery_orders
        UNION ALL SELECT 5, geo_region_id::TEXT, geo_region_id IN (SELECT id FROM geo_regions)
        FROM delivery_orders
        UNION ALL SELECT 6, cancel_reason_id::TEXT, cancel_reason_id IN (SELECT id FROM cancel_reasons)
        FROM delivery_orders
        UNION ALL SELECT 7, source_id, source_id IN (SELECT customer_crt_id FROM caller_responses)
        FROM outbound_request_logs
        UNION ALL SELECT 8, outbound_request_log_id::TEXT,
                         outbound_request_log_id IN (SELECT id FROM outbound_request_logs)
        FROM outbound_call_dispositions
        UNION ALL SELECT 9, disposition_id::TEXT, disposition_id IN (SELECT id FROM {{all_legs}})
        FROM outbound_call_dispositions
        UNION ALL SELECT 10, case_cc_id::TEXT, case_cc_id IN (SELECT id FROM sf_cases)
        FROM sf_case_cc_details
        UNION ALL SELECT 11, crn, crn IN (SELECT order_id FROM delivery_orders)
        FROM sf_cases
    )
) USING (link)
GROUP BY source_table, source_column
