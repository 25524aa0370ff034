WITH calls AS (
    SELECT DISTINCT order_id, customer_crt_id FROM caller_responses WHERE customer_crt_id IS NOT NULL
)
SELECT o.id,
       (SELECT count(*) FROM calls s WHERE s.order_id = o.id) AS sessions,
       (SELECT coalesce(sum(coalesce(talk_time, 0) + coalesce(hold_time, 0)), 0)::BIGINT
        FROM calls s JOIN disposed_calls USING (customer_crt_id)
        WHERE s.order_id = o.id) AS handle_ms,
       (SELECT count(*) FROM calls s JOIN outbound_request_logs q ON q.source_id = s.customer_crt_id
        WHERE s.order_id = o.id) AS callback_requests,
       (SELECT count(*) FROM sf_cases c WHERE c.crn = o.order_id) AS tickets,
       (SELECT count(DISTINCT c.id) FROM sf_cases c JOIN {{parsed_details}} d ON d.case_cc_id = c.id
        WHERE c.crn = o.order_id AND d.escalated) AS escalated_tickets
FROM delivery_orders o
