SELECT *, date_trunc('month', created_at + INTERVAL 330 MINUTE)::DATE AS month,
       (epoch_us(closed_at) + 500000) // 1000000 - (epoch_us(created_at) + 500000) // 1000000
           AS duration
FROM sf_cases
