SELECT geo_region_id, vehicle_id, coalesce(order_call_stage, queue_stage) AS vicinity,
       count(DISTINCT id) AS total_calls
FROM {{cohort_responses}}
GROUP BY ALL
