SELECT order_week, status, count(*) AS total_orders,
       count(*) FILTER (sessions > 0) AS orders_with_calls,
       count(*) FILTER (direct) AS orders_with_non_ivr_calls,
       avg(sessions) FILTER (sessions > 0) AS avg_enquires,
       avg(sessions) FILTER (inbound) AS avg_inbound_enquires,
       avg(sessions) FILTER (outbound) AS avg_outbound_enquires,
       avg(sessions) FILTER (direct) AS avg_non_ivr_enquires,
       avg(sessions) FILTER (direct_in) AS avg_non_ivr_inbound_enquires,
       avg(sessions) FILTER (direct_out) AS avg_non_ivr_outbound_enquires,
       count(*) FILTER (sessions > 0) / count(*) AS perc_orders_with_calls,
       count(*) FILTER (inbound) / count(*) AS perc_orders_with_inbound_calls,
       count(*) FILTER (outbound) / count(*) AS perc_orders_with_outbound_calls,
       count(*) FILTER (direct) / count(*) AS perc_orders_with_non_ivr_calls,
       count(*) FILTER (direct_in) / count(*) AS perc_orders_with_non_ivr_inbound_calls,
       count(*) FILTER (direct_out) / count(*) AS perc_orders_with_non_ivr_outbound_calls
FROM chosen_orders
GROUP BY ALL
