SELECT week, geo_region_id,
       row_number() OVER (PARTITION BY week, geo_region_id ORDER BY sessions DESC, driver_id)::INT
           AS place,
       driver_id, sessions
FROM (
    SELECT date_trunc('week', response_ts + INTERVAL 330 MINUTE)::DATE AS week, d.geo_region_id,
           r.driver_id, count(DISTINCT customer_crt_id) AS sessions
    FROM caller_responses r JOIN drivers d ON d.id = r.driver_id
    WHERE caller_type = 1 AND customer_crt_id IS NOT NULL AND response_ts IS NOT NULL
      AND d.is_test IS NOT TRUE AND NOT d.on_test_list
    GROUP BY ALL
)
QUALIFY place <= 10
