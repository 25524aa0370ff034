SELECT id, max(if(system_disposition = 'CONNECTED', 1, 0)) AS connected
FROM (
    SELECT r.id, d.system_disposition
    FROM outbound_request_logs r JOIN {{linked_dials}} d ON d.request_id = r.id
    WHERE (r.status IS NULL OR r.status NOT IN (2, 5)) AND d.dialed_time IS NOT NULL
      AND r.created_at + INTERVAL 330 MINUTE >= '2023-03-20'
    QUALIFY rank() OVER (PARTITION BY r.id ORDER BY d.dialed_time) = 1
)
GROUP BY id
