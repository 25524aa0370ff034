SELECT reason, count(*) AS total_tickets,
       count(*) FILTER (status = 'Open') AS total_open_tickets,
       count(*) FILTER (status = 'Closed') AS total_closed_tickets,
       count(*) FILTER (raised_by = 'Partner') AS total_partner_tickets,
       count(*) FILTER (raised_by = 'Customer') AS total_customer_tickets
FROM {{case_reasons}}
GROUP BY ALL
