SELECT * FROM all_clicks
