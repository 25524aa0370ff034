WITH attempts AS (
    SELECT r.id, date_trunc('week', r.created_at + INTERVAL 330 MINUTE)::DATE AS week,
           row_number() OVER (PARTITION BY r.id ORDER BY d.dialed_time)::INT AS attempt,
           bool_or(d.system_disposition IS NOT DISTINCT FROM 'CONNECTED') AS connects
    FROM outbound_request_logs r
    JOIN {{linked_dials}} d ON d.request_id = r.id
    WHERE (r.status IS NULL OR r.status NOT IN (2, 5)) AND d.dialed_time IS NOT NULL
    GROUP BY r.id, r.created_at, d.dialed_time
), needed AS (
    SELECT * FROM attempts
    QUALIFY attempt <= coalesce(min(attempt) FILTER (connects) OVER (PARTITION BY id), attempt)
), counts AS (
    SELECT week, attempt, count(*) AS reached, count(*) FILTER (connects) AS connected
    FROM needed GROUP BY ALL
)
SELECT *, connected / reached AS connect_rate,
       sum(connected) OVER so_far / first_value(reached) OVER so_far AS cumulative_rate
FROM counts
WINDOW so_far AS (PARTITION BY week ORDER BY attempt)
