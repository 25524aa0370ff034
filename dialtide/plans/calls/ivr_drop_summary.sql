WITH calls AS (
    SELECT *, total_attempts = 1 AS once, total_attempts > 1 AS again,
           CASE WHEN dtmf_inputs = '' THEN 'silent'
                WHEN dtmf_inputs <> '' THEN if(complete_string = 1, 'whole', 'broken') END AS ending
    FROM {{ivr_drop_outcomes}}
)
SELECT 'IVR Drop' AS order_status, count(call_id) AS total_calls,
       100 * count(call_id) FILTER (once) / nullif(total_calls, 0) AS pct_one_time_callers,
       100 * count(call_id) FILTER (once AND ending = 'silent') / nullif(total_calls, 0)
           AS pct_one_time_callers_no_input,
       100 * count(call_id) FILTER (once AND ending = 'whole') / nullif(total_calls, 0)
           AS pct_one_time_callers_flow_complete,
       100 * count(call_id) FILTER (once AND ending = 'broken') / nullif(total_calls, 0)
           AS pct_one_time_callers_dropoff,
       100 * count(call_id) FILTER (again) / nullif(total_calls, 0) AS pct_repeated_callers,
       100 * count(call_id) FILTER (again AND ending = 'silent') / nullif(total_calls, 0)
           AS pct_repeated_callers_no_input,
       100 * count(call_id) FILTER (again AND ending = 'whole') / nullif(total_calls, 0)
           AS pct_repeated_callers_flow_complete,
       100 * count(call_id) FILTER (again AND ending = 'broken') / nullif(total_calls, 0)
           AS pct_repeated_callers_dropoff,
       count(DISTINCT call_list_id) FILTER (again) AS total_repeat_users
FROM calls
HAVING count(*) > 0
