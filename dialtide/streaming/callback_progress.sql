SELECT r.id, count(d.id) AS dials,
       CASE WHEN bool_or(d.system_disposition = 'CONNECTED') THEN 'connected'
            WHEN count(d.id) > 0 THEN 'dialed' ELSE 'waiting' END AS state,
       min((epoch_us(d.dialed_time) + 500000) // 1000000 - (epoch_us(r.created_at) + 500000) // 1000000)
           FILTER (d.system_disposition = 'CONNECTED') AS connect_seconds
FROM outbound_request_logs r
LEFT JOIN {{linked_dials}} d ON d.request_id = r.id
GROUP BY r.id
