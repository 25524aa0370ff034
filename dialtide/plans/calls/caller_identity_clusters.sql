WITH RECURSIVE callers AS (
    SELECT DISTINCT customer_crt_id,
           CASE caller_type WHEN 1 THEN 'driver:' || driver_id
                            WHEN 2 THEN 'customer:' || customer_id END AS account
    FROM caller_responses
    WHERE account IS NOT NULL
), uses AS (
    SELECT DISTINCT account, 'phone:' || right(phone, 10) AS phone
    FROM callers JOIN {{all_legs}} l USING (customer_crt_id)
    WHERE regexp_full_match(right(l.phone, 10), '[0-9]{10}')
), edges AS (
    SELECT account AS a, phone AS b FROM uses UNION ALL SELECT phone, account FROM uses
), reach (node, label) USING KEY (node) AS (
    SELECT DISTINCT account, account FROM callers
    UNION ALL
    SELECT e.b, min(r.label)
    FROM reach r JOIN edges e ON e.a = r.node LEFT JOIN recurring.reach known ON known.node = e.b
    WHERE known.label IS NULL OR r.label < known.label
    GROUP BY e.b
)
SELECT node AS account, label AS cluster, count(*) OVER (PARTITION BY label) AS cluster_size
FROM reach
WHERE node NOT LIKE 'phone:%'
