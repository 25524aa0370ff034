SELECT id, customer_crt_id, phone, dialed_time
FROM abandoned_calls a
ANTI JOIN outbound_request_logs r
  ON r.source_id = a.customer_crt_id
 AND r.created_at BETWEEN a.dialed_time AND a.dialed_time + INTERVAL 10 MINUTE
WHERE call_type = 'inbound' AND dialed_time IS NOT NULL
