SELECT * FROM us_clicks
