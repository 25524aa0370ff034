SELECT queue_name, queue_stage AS inferred_stage, count(DISTINCT id) AS responses,
       count(DISTINCT id) FILTER (order_call_stage IS NOT NULL) AS recorded,
       count(DISTINCT id) FILTER (lower(trim(order_call_stage, ' ')) = queue_stage) AS agreeing,
       agreeing / nullif(recorded, 0) AS agreement
FROM (
    SELECT * REPLACE (replace(queue_stage, 'unknown_vicinity', 'unknown') AS queue_stage)
    FROM {{responses_with_queue_stage}}
)
GROUP BY queue_name, queue_stage
