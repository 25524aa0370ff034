SELECT source_id, order_id, driver_id, queue_name, coalesce(ivr, 'ivr_null') AS ivr, city, channel,
       vehicle_id, coalesce(crn, 'CRN000000000000') AS crn,
       coalesce(nullif(dtmf_inputs, ''), 'NoDTMFFound') AS dtmf_inputs,
       CASE caller_type WHEN 0 THEN 'Unknown' WHEN 1 THEN 'Driver' WHEN 2 THEN 'Customer'
            ELSE 'ND' END AS call_raisedby,
       CASE WHEN status IS NULL THEN 'NOR' WHEN status = 4 THEN 'Completed'
            ELSE 'Cancelled' END AS order_status,
       CASE WHEN order_id IS NULL THEN 'NOR' ELSE 'OR' END AS call_type_modified,
       CASE WHEN vehicle_id IS NULL THEN 'ND' WHEN vehicle_id = 97 THEN '2w'
            ELSE 'Trucks' END AS vehicle_name
FROM (
    SELECT DISTINCT r.customer_crt_id AS source_id, r.order_id, r.driver_id, r.queue_name,
           r.caller_type, r.ivr, r.city, r.channel, o.status, o.order_id AS crn, a.dtmf_inputs,
           CASE WHEN r.order_id IS NULL AND r.caller_type = 1 THEN d.vehicle_id
                ELSE o.vehicle_id END AS vehicle_id
    FROM {{parsed_responses}} r
    SEMI JOIN {{callback_requests}} q ON q.source_id = r.customer_crt_id
    LEFT JOIN delivery_orders o ON o.id = r.order_id
    LEFT JOIN drivers d ON d.id = r.driver_id
    LEFT JOIN abandoned_calls a ON a.customer_crt_id = r.customer_crt_id
)
