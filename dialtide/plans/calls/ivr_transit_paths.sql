SELECT * EXCLUDE (menu) FROM {{abandoned_menu_paths}} WHERE menu = 'transit'
