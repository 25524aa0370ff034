WITH months AS (
    SELECT DISTINCT (date_trunc('month', created_at + INTERVAL 330 MINUTE) - to_months(back))::DATE AS month
    FROM caller_responses, (VALUES (0), (1)) steps(back)
), pairs AS (
    SELECT month, r.customer_crt_id, l.talk_time + l.hold_time AS ms,
           unnest([
               'total_inbound',
               if(r.order_id IS NULL, 'nor', 'or'),
               CASE WHEN o.vehicle_id = 97 THEN 'or_two_wheeler'
                    WHEN o.vehicle_id <> 97 THEN 'or_trucks' END,
               if(r.order_id IS NULL AND r.driver_id IS NOT NULL, 'nor_partner', NULL),
               CASE WHEN r.order_id IS NOT NULL THEN NULL
                    WHEN d.vehicle_id = 97 THEN 'nor_partner_two_wheeler'
                    WHEN d.vehicle_id <> 97 THEN 'nor_partner_trucks' END,
               if(r.order_id IS NULL AND r.customer_id IS NOT NULL, 'nor_customer', NULL),
               if(coalesce(r.order_id, r.driver_id, r.customer_id) IS NULL, 'unknown', NULL)
           ]) AS segment
    FROM caller_responses r
    JOIN {{all_legs}} l ON l.customer_crt_id = r.customer_crt_id
    LEFT JOIN delivery_orders o ON o.id = r.order_id
    LEFT JOIN drivers d ON d.id = r.driver_id
    CROSS JOIN months
    WHERE r.created_at + INTERVAL 330 MINUTE BETWEEN month AND month + INTERVAL 1 MONTH
      AND l.created_at + INTERVAL 330 MINUTE BETWEEN month AND month + INTERVAL 1 MONTH
), segments AS (
    SELECT month, segment, count(DISTINCT customer_crt_id) AS sessions,
           sign(sum(ms)) * ((abs(sum(ms)) + 5 * sessions) // (10 * sessions)) / 100 AS seconds
    FROM pairs
    GROUP BY month, segment
), lookups AS (
    SELECT month, map(list(segment), list(sessions)) AS n, map(list(segment), list(seconds)) AS aht
    FROM segments
    WHERE segment IS NOT NULL
    GROUP BY month
)
SELECT month,
       coalesce(n['total_inbound'], 0) AS total_inbound_calls,
       aht['total_inbound'] AS total_inbound_calls_aht,
       coalesce(n['or'], 0) AS or_calls,
       aht['or'] AS or_calls_aht,
       coalesce(n['or_two_wheeler'], 0) AS or_two_wheeler_calls,
       aht['or_two_wheeler'] AS or_two_wheeler_calls_aht,
       coalesce(n['or_trucks'], 0) AS or_trucks_calls,
       aht['or_trucks'] AS or_trucks_calls_aht,
       coalesce(n['nor'], 0) AS nor_calls,
       aht['nor'] AS nor_calls_aht,
       coalesce(n['nor_partner'], 0) AS nor_partner_calls,
       aht['nor_partner'] AS nor_partner_calls_aht,
       coalesce(n['nor_partner_two_wheeler'], 0) AS nor_partner_two_wheeler_calls,
       aht['nor_partner_two_wheeler'] AS nor_partner_two_wheeler_calls_aht,
       coalesce(n['nor_partner_trucks'], 0) AS nor_partner_trucks_calls,
       aht['nor_partner_trucks'] AS nor_partner_trucks_calls_aht,
       coalesce(n['nor_customer'], 0) AS nor_customer_calls,
       aht['nor_customer'] AS nor_customer_calls_aht,
       coalesce(n['unknown'], 0) AS unknown_calls,
       aht['unknown'] AS unknown_calls_aht
FROM lookups
