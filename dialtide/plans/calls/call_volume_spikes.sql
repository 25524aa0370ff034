WITH hourly AS (
    SELECT city, date_trunc('hour', response_ts + INTERVAL 330 MINUTE) AS hour_start,
           count(DISTINCT customer_crt_id) AS sessions
    FROM {{parsed_responses}}
    WHERE customer_crt_id IS NOT NULL AND response_ts IS NOT NULL
    GROUP BY ALL
)
SELECT h.city, h.hour_start, h.sessions, median(coalesce(p.sessions, 0))::BIGINT AS baseline,
       h.sessions >= 10 AND h.sessions > 3 * baseline AS is_spike
FROM (SELECT *, unnest(range(1, 8)) AS days_back FROM hourly) h
LEFT JOIN hourly p
  ON p.city IS NOT DISTINCT FROM h.city AND p.hour_start = h.hour_start - to_days(h.days_back)
GROUP BY h.city, h.hour_start, h.sessions
