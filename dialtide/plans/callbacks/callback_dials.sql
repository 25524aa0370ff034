SELECT r.id, k.disposition_id AS disposed_call_id, l.system_disposition,
       l.dialed_time + INTERVAL 330 MINUTE AS dialed_time_ist,
       (l.dialed_time + INTERVAL 330 MINUTE)::DATE AS call_date,
       (epoch_us(l.dialed_time) + 500000) // 1000000 AS dialed_epoch_ts,
       right(l.phone, 10) AS phone
FROM {{callback_requests}} r
JOIN outbound_call_dispositions k ON k.outbound_request_log_id = r.id
LEFT JOIN (
    SELECT * FROM {{all_legs}}
    WHERE campaign_id = '38' AND created_at + INTERVAL 330 MINUTE >= '2023-03-01'
) l ON l.id = k.disposition_id
