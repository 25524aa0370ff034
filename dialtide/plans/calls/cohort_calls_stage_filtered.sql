SELECT filters, coalesce(order_call_stage, queue_stage) AS vicinity, count(DISTINCT id) AS total_calls
FROM (SELECT *, unnest(['none', 'region', 'vehicle', 'both']) AS filters FROM {{cohort_responses}})
WHERE (filters IN ('none', 'vehicle') OR geo_region_id = 1)
  AND (filters IN ('none', 'region') OR vehicle_id = 97)
GROUP BY ALL
