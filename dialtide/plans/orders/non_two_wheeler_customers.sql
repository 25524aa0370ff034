SELECT DISTINCT customer_id
FROM {{finished_orders}}
WHERE status = 4 AND deleted_at IS NULL AND order_id IS NOT NULL AND vehicle_id <> 97
  AND date_trunc('month', day) <= '2023-02-28'
