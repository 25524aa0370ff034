WITH paths AS (
    SELECT m.ivr,
           ['START'] || [key FOR key IN string_split(a.dtmf_inputs, ',') IF key <> ''] || ['END'] AS path
    FROM abandoned_calls a
    JOIN (SELECT DISTINCT customer_crt_id, ivr FROM caller_responses WHERE ivr <> 'none') m
      USING (customer_crt_id)
    WHERE a.dtmf_inputs IS NOT NULL
)
SELECT ivr, path[step] AS from_key, path[step + 1] AS to_key, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY ivr, from_key) AS share
FROM (SELECT *, unnest(range(1, len(path))) AS step FROM paths)
GROUP BY ivr, from_key, to_key
