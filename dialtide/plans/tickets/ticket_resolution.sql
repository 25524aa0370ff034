SELECT t.*, o.geo_region_id, o.vehicle_id, o.order_id AS crn_id, o.created_at AS order_created
FROM (
    SELECT month, geo_region_name, order_stage_v2, issue_v2, raised_by, crn,
           if(duration <= 14400, 1, 0) AS resolved_in_four_hours,
           if(duration <= 86400, 1, 0) AS resolved_in_a_day,
           if(duration <= 172800, 1, 0) AS resolved_in_2_day,
           if(duration <= 10, 1, 0) AS fcr, count(*) AS tickets
    FROM {{case_durations}} c LEFT JOIN sf_case_cc_details d ON d.case_cc_id = c.id
    WHERE c.created_at + INTERVAL 330 MINUTE BETWEEN '2023-03-01' AND '2023-04-01'
    GROUP BY ALL
) t
JOIN delivery_orders o ON o.order_id = t.crn
