SELECT 'disposed' AS origin, *, '' AS dtmf_inputs FROM disposed_calls
UNION ALL BY NAME
SELECT 'abandoned' AS origin, *, 0::BIGINT AS talk_time, 0::BIGINT AS hold_time FROM abandoned_calls
