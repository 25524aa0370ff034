WITH done AS (
    SELECT id, customer_id, order_week, min(order_week) OVER (PARTITION BY customer_id) AS cohort_week
    FROM {{finished_orders}}
    WHERE status = 4 AND deleted_at IS NULL AND customer_id IS NOT NULL
), members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week, needed_support) AS cohort_size
    FROM (
        SELECT o.customer_id, o.cohort_week, count(r.id) > 0 AS needed_support
        FROM done o LEFT JOIN caller_responses r ON r.order_id = o.id
        WHERE o.order_week = o.cohort_week
        GROUP BY ALL
    )
)
SELECT m.cohort_week, m.needed_support, ((o.order_week - m.cohort_week) // 7)::INT AS weeks_since,
       count(DISTINCT customer_id) AS active_customers, m.cohort_size,
       count(DISTINCT customer_id) / m.cohort_size AS retention
FROM members m JOIN done o USING (customer_id)
GROUP BY m.cohort_week, m.needed_support, weeks_since, m.cohort_size
