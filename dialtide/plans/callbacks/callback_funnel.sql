SELECT * FROM {{callback_funnel_all_requests}} WHERE city IS NOT NULL AND vehicle_id IS NOT NULL
