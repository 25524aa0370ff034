SELECT * EXCLUDE (menu),
       if(total_steps > 1 AND regexp_full_match(first_step || last_step, '1[1-6]|2[19]'), 1, 0)
           AS complete_string,
       if(regexp_full_match(first_step || last_step, '1[1-4]|2[19]'), 1, 0) AS auto_resolved
FROM {{abandoned_menu_paths}}
WHERE menu = 'drop'
