SELECT c.id, max(d.escalated::INT) AS escalated
FROM sf_cases c JOIN {{parsed_details}} d ON d.case_cc_id = c.id
WHERE c.created_at + INTERVAL 330 MINUTE >= '2023-03-20'
GROUP BY c.id
