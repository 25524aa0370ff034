WITH calls AS (
    SELECT DISTINCT l.id, o.id AS order_id, o.order_id AS crn, l.dialed_time,
           left(l.dtmf_inputs, 1) AS first_step, right(l.dtmf_inputs, 1) AS last_step
    FROM abandoned_calls l
    JOIN caller_responses r ON r.customer_crt_id = l.customer_crt_id
    JOIN delivery_orders o ON o.id = r.order_id
    WHERE r.caller_type = 1 AND r.ivr ILIKE '%drop%' AND r.ivr NOT ILIKE '%customer%'
      AND o.geo_region_id IS NOT NULL AND l.dialed_time IS NOT NULL
), followed AS (
    SELECT first_step, last_step,
           EXISTS (
               FROM disposed_calls l JOIN caller_responses r USING (customer_crt_id)
               WHERE r.caller_type = 1 AND r.order_id = c.order_id
                 AND l.system_disposition = 'CONNECTED'
                 AND l.dialed_time BETWEEN c.dialed_time AND c.dialed_time + INTERVAL 24 HOUR
           ) AS agent,
           EXISTS (
               FROM sf_cases t
               WHERE t.raised_by = 'Partner' AND t.crn = c.crn
                 AND t.created_at BETWEEN c.dialed_time AND c.dialed_time + INTERVAL 24 HOUR
           ) AS ticket
    FROM calls c
)
SELECT first_step, last_step,
       if(regexp_full_match(first_step || last_step, '1[1-4]|2[19]'), 1, 0) AS auto_resolved,
       count(*) AS calls, count(*) FILTER (agent) AS reached_agent,
       count(*) FILTER (ticket) AS ticketed, count(*) FILTER (NOT agent AND NOT ticket) AS contained,
       contained / count(*) AS containment_rate
FROM followed
GROUP BY 1, 2, 3
