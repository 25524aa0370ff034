SELECT DISTINCT * FROM (
    SELECT c.*, unnest(string_split(d.issue_v2, ';')) AS reason
    FROM sf_cases c JOIN sf_case_cc_details d ON d.case_cc_id = c.id
    WHERE d.issue_v2 <> ''
)
