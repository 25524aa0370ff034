WITH issues AS (
    SELECT *, count(*) OVER (PARTITION BY issue) AS cases
    FROM (SELECT DISTINCT id, lower(trim(reason, ' ')) AS issue FROM {{case_reasons}})
    WHERE issue <> ''
)
SELECT a.issue AS issue_a, b.issue AS issue_b, count(*) AS cases_both, a.cases AS cases_a,
       b.cases AS cases_b,
       count(*) * (SELECT count(DISTINCT id) FROM issues) / (a.cases * b.cases) AS lift
FROM issues a JOIN issues b ON a.id = b.id AND a.issue < b.issue
GROUP BY a.issue, b.issue, a.cases, b.cases
