SELECT c.id AS case_id, r.id AS response_id, r.queue_name,
       (epoch_us(c.created_at) - epoch_us(r.response_ts)) // 1000000 AS gap_seconds
FROM sf_cases c
LEFT JOIN delivery_orders o ON o.order_id = c.crn
LEFT JOIN caller_responses r
  ON r.order_id = o.id AND r.response_ts BETWEEN c.created_at - INTERVAL 24 HOUR AND c.created_at
QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY r.response_ts DESC NULLS LAST, r.id DESC) = 1
