SELECT r.menu, r.order_id,
       rank() OVER (PARTITION BY r.menu, r.order_id ORDER BY a.call_id NULLS LAST)::INT
           AS call_sequence,
       count(a.call_id) OVER (PARTITION BY r.menu, r.order_id) AS total_attempts,
       a.call_id, a.call_list_id, a.dtmf_inputs, r.ivr,
       a.dtmf_inputs[1] AS first_step, a.dtmf_inputs[3] AS second_step, a.dtmf_inputs[-1] AS last_step,
       len(string_split(a.dtmf_inputs, ','))::INT AS total_steps, o.geo_region_id, g.name
FROM (SELECT *, unnest(['transit', 'drop']) AS menu FROM caller_responses) r
JOIN abandoned_calls a ON a.customer_crt_id = r.customer_crt_id
JOIN delivery_orders o ON o.id = r.order_id AND o.geo_region_id IS NOT NULL
LEFT JOIN geo_regions g ON g.id = o.geo_region_id
WHERE r.caller_type = 1 AND contains(lower(r.ivr), r.menu) AND NOT contains(lower(r.ivr), 'customer')
