WITH events AS (
    SELECT 'caller_responses' AS source_table, id, response_ts AS happened_at, created_at
    FROM caller_responses
    UNION
    SELECT origin || '_calls', id, dialed_time, created_at FROM {{all_legs}}
)
SELECT source_table, day, count(*) AS total_rows, count(*) FILTER (delay > 3600) AS late_rows,
       count(*) FILTER (stored_on > day) AS later_day_rows, max(delay) AS max_delay_seconds
FROM (
    SELECT source_table, (happened_at + INTERVAL 330 MINUTE)::DATE AS day,
           (created_at + INTERVAL 330 MINUTE)::DATE AS stored_on,
           (epoch_us(created_at) + 500000) // 1000000 - (epoch_us(happened_at) + 500000) // 1000000
               AS delay
    FROM events
    WHERE happened_at IS NOT NULL
)
GROUP BY source_table, day
