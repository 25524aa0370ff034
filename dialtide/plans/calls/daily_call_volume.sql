SELECT * FROM {{call_volume_of_all_days}} WHERE day BETWEEN '2023-03-31' AND '2023-04-04'
