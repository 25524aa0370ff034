SELECT date, vicinity, count(*) AS requests, count(wait) AS dialed,
       quantile_cont(wait, 0.5) AS p50_wait, quantile_cont(wait, 0.9) AS p90_wait,
       quantile_cont(wait, 0.99) AS p99_wait
FROM (
    SELECT r.id, r.date, r.vicinity, min(d.dialed_epoch_ts - r.epoch_requested_time) AS wait
    FROM {{callback_requests}} r
    LEFT JOIN {{callback_dials}} d ON d.id = r.id
    WHERE r.status IS NULL OR r.status NOT IN (2, 5)
    GROUP BY ALL
)
GROUP BY ALL
