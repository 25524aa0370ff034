WITH latest AS (
    SELECT case_cc_id, issue_v2 FROM sf_case_cc_details
    QUALIFY row_number() OVER (PARTITION BY case_cc_id ORDER BY created_at DESC, id DESC) = 1
)
SELECT month, raised_by, issue_v2, count(*) AS tickets,
       count(*) FILTER (duration <= 10) / count(*) AS fcr_rate,
       count(*) FILTER (duration <= 14400) / count(*) AS four_hour_rate,
       count(*) FILTER (duration <= 86400) / count(*) AS one_day_rate,
       count(*) FILTER (duration <= 172800) / count(*) AS two_day_rate,
       median(duration) AS median_seconds
FROM {{case_durations}} c LEFT JOIN latest d ON d.case_cc_id = c.id
GROUP BY ALL
