SELECT geo_region_name AS genam,
       count(*) FILTER (status IN ('Open', 'Closed')) AS total_open_close_tickets,
       count(*) FILTER (status = 'Open') AS total_open_tickets,
       count(*) FILTER (status = 'Closed') AS total_closed_tickets,
       count(*) AS total_tickets,
       count(*) FILTER (raised_by = 'Customer') AS total_customer,
       count(*) FILTER (raised_by = 'Partner') AS total_partner
FROM sf_cases
SEMI JOIN {{case_reasons}} USING (id)
WHERE raised_by IN ('Customer', 'Partner')
GROUP BY ALL
