SELECT *, info ->> 'channel' AS channel, info ->> 'user_city' AS city,
       info ->> 'order_call_stage' AS order_call_stage
FROM (
    SELECT *, CASE WHEN json_type(TRY_CAST(caller_info AS JSON)) = 'OBJECT' THEN caller_info END AS info
    FROM caller_responses
)
