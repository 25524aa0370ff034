SELECT date, city, ivr, vicinity, call_type_modified, order_status, vehicle_name, call_raisedby,
       vehicle_id,
       count(DISTINCT id) AS total_requests,
       nullif(count(DISTINCT id) FILTER (requested), 0) AS unique_requests,
       nullif(count(DISTINCT id) FILTER (dialed), 0) AS unique_requests_dialed,
       nullif(count(DISTINCT id) FILTER (rang), 0) AS unique_requests_attempted,
       nullif(count(DISTINCT id) FILTER (connected), 0) AS unique_requests_connected,
       if(bool_or(requested), count(DISTINCT mobile) FILTER (requested), NULL)
           AS unique_mobile_numbers_requested,
       if(bool_or(dialed), count(DISTINCT mobile) FILTER (dialed), NULL)
           AS unique_mobile_numbers_dialed,
       if(bool_or(rang), count(DISTINCT mobile) FILTER (rang), NULL)
           AS unique_mobile_numbers_attempted,
       if(bool_or(connected), count(DISTINCT mobile) FILTER (connected), NULL)
           AS unique_mobile_numbers_connected
FROM (
    SELECT *, flag = 1 AS requested, requested AND disposed_call_id IS NOT NULL AS dialed,
           dialed AND attempted = 1 AS rang, dialed AND system_disposition = 'CONNECTED' AS connected
    FROM {{callback_facts}}
)
GROUP BY ALL
