WITH chosen_orders AS (
    SELECT * FROM {{order_call_classes}} WHERE order_week BETWEEN '2023-01-23' AND '2023-03-27'
)
SELECT * FROM {{contact_rates_of_chosen_orders}}
