SELECT id, verdict, if(verdict = 'ok', (response_ts + INTERVAL 330 MINUTE)::DATE, NULL) AS day,
       if(verdict = 'ok', channel, NULL) AS channel, if(verdict = 'ok', city, NULL) AS city,
       if(verdict = 'ok', order_call_stage, NULL) AS order_call_stage
FROM (
    SELECT DISTINCT *,
           CASE WHEN customer_crt_id IS NULL THEN 'no_session'
                WHEN response_ts IS NULL THEN 'no_time'
                WHEN caller_info IS NOT NULL AND info IS NULL THEN 'bad_info'
                WHEN caller_type IS NULL OR caller_type NOT IN (0, 1, 2) THEN 'bad_caller_type'
                ELSE 'ok' END AS verdict
    FROM {{parsed_responses}}
)
