SELECT * FROM {{finished_orders}}
WHERE deleted_at IS NULL AND day BETWEEN '2023-03-31' AND '2023-04-04'
