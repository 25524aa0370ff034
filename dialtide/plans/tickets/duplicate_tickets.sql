WITH topics AS (
    SELECT DISTINCT id, crn, created_at, closed_at, lower(trim(piece, ' ')) AS issue
    FROM (
        SELECT c.*, unnest(string_split(d.issue_v2, ';')) AS piece
        FROM sf_cases c JOIN sf_case_cc_details d ON d.case_cc_id = c.id
        WHERE c.crn IN (SELECT order_id FROM delivery_orders)
    )
    WHERE issue <> ''
)
SELECT b.id, b.crn, a.id AS original_id,
       (epoch_us(b.created_at) - epoch_us(a.created_at)) // 1000000 AS gap_seconds
FROM topics a JOIN topics b ON a.crn = b.crn AND a.issue = b.issue
WHERE (a.created_at, a.id) < (b.created_at, b.id)
  AND (a.closed_at IS NULL OR a.closed_at > b.created_at)
QUALIFY row_number() OVER (PARTITION BY b.id ORDER BY a.created_at, a.id) = 1
