WITH responses AS (
    SELECT *, [
        word
        FOR word IN ['accept', 'start', 'end', 'transit', 'nor', 'drop', 'default_unknown', 'none']
        IF queue_name ILIKE '%' || word || '%'
    ][1] AS keyword
    FROM caller_responses
)
SELECT o.geo_region_id AS geo_id, o.vehicle_id AS veh_id,
       if(keyword = 'default_unknown', keyword, coalesce(keyword, 'other') || '_vicinity')
           AS vicinity_state,
       count(DISTINCT r.id) AS total_calls,
       count(DISTINCT r.id) FILTER (r.ivr <> 'none') AS total_ivr_calls,
       count(DISTINCT r.id) FILTER (r.ivr = 'none') AS total_non_ivr_calls
FROM drivers d
LEFT JOIN (SELECT DISTINCT driver_id, geo_region_id, vehicle_id FROM delivery_orders) o
  ON o.driver_id = d.id
LEFT JOIN responses r ON r.driver_id = d.id
WHERE d.is_test OR d.on_test_list
GROUP BY ALL
