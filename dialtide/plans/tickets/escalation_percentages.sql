SELECT issue_v2, escalate_count,
       ((20000 * escalate_count + all_escalated) // (2 * all_escalated)) / 100 AS escal_percn,
       total_count,
       ((20000 * escalate_count + all_details) // (2 * all_details)) / 100 AS total_percn
FROM {{weekly_escalation_counts}}
