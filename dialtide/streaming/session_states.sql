SELECT customer_crt_id, count(*) OVER session AS legs,
       sum(coalesce(talk_time, 0) + coalesce(hold_time, 0)) OVER session::BIGINT AS handle_ms,
       origin AS last_origin, system_disposition AS last_disposition, created_at AS last_created_at
FROM {{all_legs}}
WHERE customer_crt_id IS NOT NULL
WINDOW session AS (PARTITION BY customer_crt_id)
QUALIFY row_number() OVER (session ORDER BY created_at DESC, origin DESC, id DESC) = 1
