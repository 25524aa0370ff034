SELECT customer_crt_id, count(DISTINCT id) AS responses, min(created_at) AS first_created_at
FROM caller_responses
ANTI JOIN {{all_legs}} USING (customer_crt_id)
WHERE customer_crt_id IS NOT NULL
  AND created_at + INTERVAL 330 MINUTE BETWEEN '2023-03-01' AND '2023-04-01'
GROUP BY ALL
