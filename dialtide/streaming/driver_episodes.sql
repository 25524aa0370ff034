WITH gaps AS (
    SELECT *, response_ts - lag(response_ts) OVER (PARTITION BY driver_id ORDER BY response_ts) AS gap
    FROM caller_responses
    WHERE caller_type = 1 AND driver_id IS NOT NULL AND response_ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY driver_id ORDER BY response_ts) AS episode
    FROM gaps
)
SELECT driver_id, min(response_ts) AS started_at, max(response_ts) AS ended_at,
       count(DISTINCT id) AS responses, count(DISTINCT customer_crt_id) AS sessions
FROM numbered
GROUP BY driver_id, episode
