SELECT DISTINCT k.outbound_request_log_id AS request_id, l.*
FROM outbound_call_dispositions k
JOIN {{all_legs}} l ON l.id = k.disposition_id AND l.origin = k.disposition_type
