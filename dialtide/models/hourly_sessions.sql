SELECT hour_start, count(customer_crt_id) AS actual_sessions
FROM range(TIMESTAMP '2023-03-20', TIMESTAMP '2023-03-27', INTERVAL 1 HOUR) hours (hour_start)
LEFT JOIN (
    SELECT customer_crt_id, date_trunc('hour', min(response_ts) + INTERVAL 330 MINUTE) AS hour_start
    FROM caller_responses
    GROUP BY customer_crt_id
) USING (hour_start)
GROUP BY hour_start
