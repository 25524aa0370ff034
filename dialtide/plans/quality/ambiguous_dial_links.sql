SELECT outbound_request_log_id AS request_id, disposition_id, count(*) AS link_rows,
       d.system_disposition AS disposed_outcome, a.system_disposition AS abandoned_outcome,
       coalesce(d.campaign_id = '38' AND a.campaign_id = '38', false) AS both_in_campaign
FROM outbound_call_dispositions
JOIN disposed_calls d ON d.id = disposition_id
JOIN abandoned_calls a ON a.id = disposition_id
GROUP BY ALL
