SELECT origin, id, customer_crt_id, user_id, dailer_id, system_disposition, hangup_desc, dialed_time
FROM {{all_legs}} l
SEMI JOIN outbound_call_dispositions k ON k.disposition_id = l.id
WHERE campaign_id = '38' AND created_at + INTERVAL 330 MINUTE >= '2023-03-01'
