SELECT *, CASE WHEN system_disposition = 'CONNECTED' THEN call_rank ELSE 0 END AS connected_attempts
FROM (
    SELECT r.id, r.mobile, r.status, r.source_id, r.epoch_requested_time, r.hour, r.date, c.city,
           c.ivr, r.vicinity, c.call_type_modified, c.order_status, c.vehicle_name, c.call_raisedby,
           c.vehicle_id, d.disposed_call_id, d.system_disposition, d.dialed_time_ist,
           d.dialed_epoch_ts,
           CASE WHEN r.status IN (2, 5) THEN 0 ELSE 1 END AS flag,
           CASE WHEN d.system_disposition
                     IN ('CONNECTED', 'CALL_DROP', 'CALL_NOT_PICKED', 'BUSY', 'CALL_HANGUP')
                THEN 1 ELSE 0 END AS attempted,
           CASE WHEN d.dialed_time_ist IS NOT NULL THEN
                dense_rank() OVER (PARTITION BY r.id ORDER BY d.dialed_time_ist NULLS LAST)
           END::INT AS call_rank
    FROM {{callback_requests}} r
    LEFT JOIN {{callback_dials}} d ON d.id = r.id
    LEFT JOIN {{callback_call_context}} c ON c.source_id = r.source_id
)
