SELECT geo_region_id, vehicle_id,
       coalesce(order_call_stage, nullif(queue_stage, 'unknown_vicinity'), 'unknown') AS vicinity,
       count(DISTINCT id) AS total_calls
FROM {{cohort_responses}}
GROUP BY ALL
