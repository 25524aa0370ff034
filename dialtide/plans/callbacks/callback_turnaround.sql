SELECT * REPLACE (
    if(first_attempted_tat IS NULL, NULL, second_attempted_tat) AS second_attempted_tat,
    if(first_attempted_tat IS NULL, NULL, third_attempted_tat) AS third_attempted_tat,
    if(first_connected_tat IS NULL, NULL, second_connected_tat) AS second_connected_tat,
    if(first_connected_tat IS NULL, NULL, third_connected_tat) AS third_connected_tat
)
FROM (
    SELECT date, city, ivr, vicinity, call_type_modified, order_status, vehicle_name, call_raisedby,
           vehicle_id, id, hour,
           min(wait) FILTER (call_rank = 1) AS first_dialed_tat,
           min(wait) FILTER (call_rank = 2) AS second_dialed_tat,
           min(wait) FILTER (call_rank = 3) AS third_dialed_tat,
           min(wait) FILTER (call_rank = 1 AND attempted = 1) AS first_attempted_tat,
           min(wait) FILTER (call_rank = 2 AND attempted = 1) AS second_attempted_tat,
           min(wait) FILTER (call_rank = 3 AND attempted = 1) AS third_attempted_tat,
           min(wait) FILTER (connected_attempts = 1) AS first_connected_tat,
           min(wait) FILTER (connected_attempts = 2) AS second_connected_tat,
           min(wait) FILTER (connected_attempts = 3) AS third_connected_tat
    FROM (SELECT *, dialed_epoch_ts - epoch_requested_time AS wait FROM {{callback_facts}})
    WHERE flag = 1 AND call_rank IS NOT NULL AND city IS NOT NULL AND vehicle_id IS NOT NULL
    GROUP BY ALL
)
