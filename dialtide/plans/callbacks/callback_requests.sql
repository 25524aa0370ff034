SELECT id, mobile, status, source_id,
       date_trunc('second', local_time) AS requested_time_ist,
       (epoch_us(created_at) + 500000) // 1000000 AS epoch_requested_time,
       local_time::DATE AS date,
       hour(local_time)::INT AS hour,
       CASE WHEN order_call_stage ILIKE '%accept%' THEN 'accept'
            WHEN order_call_stage ILIKE '%transit%' THEN 'transit'
            WHEN order_call_stage ILIKE '%start%' THEN 'start'
            WHEN order_call_stage ILIKE '%drop%' THEN 'drop'
            WHEN order_call_stage ILIKE '%end%' THEN 'end'
            WHEN order_call_stage ILIKE '%nor%' THEN 'nor'
            WHEN order_call_stage ILIKE '%unknown%' THEN 'unable_to_fetch_location'
            ELSE 'other' END AS vicinity
FROM (SELECT *, created_at + INTERVAL 330 MINUTE AS local_time FROM outbound_request_logs)
WHERE local_time >= '2023-03-01' AND local_time < '2023-04-05'
