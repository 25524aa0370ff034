WITH spans AS (
    SELECT geo_region_name, (created_at + INTERVAL 330 MINUTE)::DATE AS opened_on,
           CASE WHEN closed_at IS NOT NULL
                THEN greatest((closed_at + INTERVAL 330 MINUTE)::DATE, opened_on) END AS closed_on
    FROM sf_cases
), case_days AS (
    SELECT *, unnest(
        (SELECT generate_series(min(opened_on), max(opened_on), INTERVAL 1 DAY) FROM spans)
    )::DATE AS day
    FROM spans
)
SELECT geo_region_name, day, count(*) FILTER (opened_on = day) AS opened,
       count(*) FILTER (closed_on = day) AS closed,
       count(*) FILTER (opened_on <= day AND (closed_on IS NULL OR closed_on > day)) AS backlog
FROM case_days
GROUP BY ALL
