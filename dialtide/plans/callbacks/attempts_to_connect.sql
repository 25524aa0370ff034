SELECT * EXCLUDE (ranks, p, spot, low, high),
       if(p = 99, 'percentile_', 'percentil_') || p AS percentile,
       (low + (high - low) * (spot % 100) // 100)::INT AS connected_attempts
FROM (
    SELECT *, (len(ranks) - 1) * p AS spot, ranks[spot // 100 + 1] AS low,
           coalesce(ranks[spot // 100 + 2], low) AS high
    FROM (
        SELECT *, unnest([10, 20, 30, 40, 50, 60, 70, 80, 90, 95, 99]) AS p
        FROM (
            SELECT date, city, ivr, vicinity, call_type_modified, order_status, vehicle_name,
                   call_raisedby, vehicle_id, hour, list(call_rank ORDER BY call_rank) AS ranks
            FROM {{callback_facts}}
            WHERE system_disposition = 'CONNECTED' AND call_rank IS NOT NULL
              AND city IS NOT NULL AND vehicle_id IS NOT NULL
            GROUP BY ALL
        )
    )
)
