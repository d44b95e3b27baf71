SELECT '(' || concat_ws(',', user_id, network_name, user_ip, user_country, website, time_spent) || ')' AS out_line
FROM us_clicks
