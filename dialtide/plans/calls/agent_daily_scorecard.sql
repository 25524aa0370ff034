SELECT *, rank() OVER (PARTITION BY day ORDER BY connected_legs DESC)::INT AS day_rank
FROM (
    SELECT (created_at + INTERVAL 330 MINUTE)::DATE AS day, user_id, count(*) AS legs,
           count(*) FILTER (system_disposition = 'CONNECTED') AS connected_legs,
           avg(talk_time + hold_time) FILTER (system_disposition = 'CONNECTED') / 1000
               AS avg_handle_seconds
    FROM disposed_calls
    WHERE user_id IS NOT NULL
    GROUP BY ALL
)
