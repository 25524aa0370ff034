SELECT raised_by, reason, count(*) FILTER (status IN ('Open', 'Closed')) AS total_tickets,
       count(*) FILTER (status = 'Open') AS total_open_tickets,
       count(*) FILTER (status = 'Closed') AS total_closed_tickets
FROM {{case_reasons}}
WHERE raised_by IN ('Customer', 'Partner')
GROUP BY ALL
