SELECT date, fate, count(*) AS requests, count(*) / sum(count(*)) OVER (PARTITION BY date) AS share
FROM (
    SELECT r.id, r.date,
           CASE WHEN count(c.source_id) = 0 THEN 'no_context'
                WHEN bool_or(c.city IS NOT NULL AND c.vehicle_id IS NOT NULL) THEN 'counted'
                WHEN count(c.city) = 0 THEN 'no_city'
                ELSE 'no_vehicle' END AS fate
    FROM {{callback_requests}} r
    LEFT JOIN {{callback_call_context}} c ON c.source_id = r.source_id
    GROUP BY r.id, r.date
)
GROUP BY date, fate
