WITH entries AS (
    SELECT info_key, info ->> info_key AS value,
           count(*) OVER (PARTITION BY info_key, info ->> info_key) AS uses
    FROM (
        SELECT info, unnest(json_keys(info)) AS info_key
        FROM (SELECT DISTINCT id, info FROM {{parsed_responses}})
    )
)
SELECT info_key, count(*) AS responses, count(*) - count(value) AS null_values,
       count(DISTINCT value) AS distinct_values,
       first(value ORDER BY uses DESC, value) FILTER (value IS NOT NULL) AS top_value
FROM entries
GROUP BY info_key
