WITH chosen_orders AS (
    SELECT * FROM {{order_call_classes}} o
    ANTI JOIN drivers d ON d.id = o.driver_id AND d.on_test_list
    WHERE order_week = '2023-03-27'
)
SELECT * FROM {{contact_rates_of_chosen_orders}}
