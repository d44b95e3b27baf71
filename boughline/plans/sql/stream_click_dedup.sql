SELECT DISTINCT * FROM all_clicks
