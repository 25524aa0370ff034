SELECT *, coalesce(actions_taken_v2 ILIKE '%escalate to%', false) AS escalated,
       TRY_CAST(extra_data AS JSON) ->> 'Action_Comments__c' AS ticket_comment
FROM sf_case_cc_details
