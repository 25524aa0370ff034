WITH sessions AS (
    SELECT date_trunc('hour', response_ts + INTERVAL 330 MINUTE) AS hour_start, queue_name,
           EXISTS (FROM disposed_calls l WHERE l.customer_crt_id = r.customer_crt_id) AS handled,
           EXISTS (FROM abandoned_calls l WHERE l.customer_crt_id = r.customer_crt_id) AS given_up
    FROM caller_responses r
    WHERE customer_crt_id IS NOT NULL AND response_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_crt_id ORDER BY response_ts, id) = 1
)
SELECT hour_start, queue_name, count(*) AS sessions, count(*) FILTER (handled) AS answered,
       count(*) FILTER (given_up AND NOT handled) AS abandoned,
       abandoned / nullif(answered + abandoned, 0) AS abandon_rate
FROM sessions
GROUP BY hour_start, queue_name
