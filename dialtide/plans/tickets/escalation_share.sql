SELECT issue_v2, escalate_count, escalate_count / all_escalated AS share
FROM {{weekly_escalation_counts}}
