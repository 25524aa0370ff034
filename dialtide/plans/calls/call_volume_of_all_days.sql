SELECT (response_ts + INTERVAL 330 MINUTE)::DATE AS day,
       count(DISTINCT customer_crt_id) FILTER (caller_type IN (1, 2)) AS total_calls,
       count(DISTINCT customer_crt_id) FILTER (caller_type = 1) AS partner_calls,
       count(DISTINCT customer_crt_id) FILTER (caller_type = 2) AS customer_calls
FROM caller_responses
WHERE response_ts IS NOT NULL
GROUP BY ALL
