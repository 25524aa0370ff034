WITH RECURSIVE parents AS (
    SELECT b.id, min(a.id) AS parent_id
    FROM outbound_request_logs b
    LEFT JOIN {{linked_dials}} d ON d.customer_crt_id = b.source_id
    LEFT JOIN outbound_request_logs a ON a.id = d.request_id AND a.created_at < b.created_at
    GROUP BY b.id
), chains AS (
    SELECT id, parent_id, id AS root_id, 0 AS depth FROM parents WHERE parent_id IS NULL
    UNION ALL
    SELECT p.id, p.parent_id, c.root_id, c.depth + 1
    FROM parents p JOIN chains c ON c.id = p.parent_id
)
SELECT * FROM chains
