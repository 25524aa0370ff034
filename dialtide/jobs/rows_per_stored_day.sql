SELECT source_table, (created_at + INTERVAL 330 MINUTE)::DATE AS day, count(*) AS total_rows
FROM (
    SELECT 'delivery_orders' AS source_table, created_at FROM delivery_orders
    UNION ALL SELECT 'caller_responses', created_at FROM caller_responses
    UNION ALL SELECT origin || '_calls', created_at FROM {{all_legs}}
    UNION ALL SELECT 'outbound_request_logs', created_at FROM outbound_request_logs
    UNION ALL SELECT 'sf_cases', created_at FROM sf_cases
    UNION ALL SELECT 'sf_case_cc_details', created_at FROM sf_case_cc_details
    UNION ALL SELECT 'outbound_call_dispositions', NULL FROM outbound_call_dispositions
    UNION ALL SELECT 'drivers', NULL FROM drivers
    UNION ALL SELECT 'vehicles', NULL FROM vehicles
    UNION ALL SELECT 'geo_regions', NULL FROM geo_regions
    UNION ALL SELECT 'cancel_reasons', NULL FROM cancel_reasons
)
GROUP BY ALL
