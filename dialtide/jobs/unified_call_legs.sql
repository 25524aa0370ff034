SELECT origin, id, customer_crt_id, campaign_id, system_disposition, right(phone, 10) AS phone,
       talk_time, hold_time, dtmf_inputs, (created_at + INTERVAL 330 MINUTE)::DATE AS day,
       customer_crt_id IS NOT NULL
           AND rank() OVER (PARTITION BY customer_crt_id ORDER BY created_at DESC) = 1 AS is_latest
FROM {{all_legs}}
