WITH contacts AS (
    SELECT caller_type, CASE caller_type WHEN 1 THEN driver_id WHEN 2 THEN customer_id END AS caller,
           customer_crt_id, min(response_ts) AS called_at
    FROM {{parsed_responses}}
    WHERE channel = 'inbound' AND customer_crt_id IS NOT NULL AND response_ts IS NOT NULL
      AND caller IS NOT NULL
    GROUP BY ALL
)
SELECT (called_at + INTERVAL 330 MINUTE)::DATE AS day, caller_type, count(*) AS contacts,
       count(*) FILTER (followers > 0) AS repeated_contacts,
       count(*) FILTER (followers > 0) / count(*) AS repeat_rate
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY caller_type, caller ORDER BY called_at
        RANGE BETWEEN INTERVAL 1 MICROSECOND FOLLOWING AND INTERVAL 24 HOUR FOLLOWING
    ) AS followers
    FROM contacts
)
GROUP BY ALL
