WITH spans AS (
    SELECT epoch_us(dialed_time + INTERVAL 330 MINUTE) AS begins,
           begins + 1000 * (coalesce(talk_time, 0) + coalesce(hold_time, 0)) AS ends
    FROM disposed_calls
    WHERE ends > begins
), parts AS (
    SELECT hour, greatest(begins, hour * 3600000000) AS begins,
           least(ends, (hour + 1) * 3600000000) AS ends
    FROM (
        SELECT *, unnest(generate_series(begins // 3600000000, (ends - 1) // 3600000000)) AS hour
        FROM spans
    )
), levels AS (
    SELECT i.hour, i.begins, count(*) AS calls
    FROM (SELECT DISTINCT hour, begins FROM parts) i
    JOIN parts p ON p.hour = i.hour AND p.begins <= i.begins AND i.begins < p.ends
    GROUP BY ALL
)
SELECT make_timestamp(hour * 3600000000) AS hour_start,
       (SELECT max(calls) FROM levels WHERE levels.hour = parts.hour) AS peak_calls,
       (sum(ends - begins) // 1000)::BIGINT AS busy_ms
FROM parts
GROUP BY hour
