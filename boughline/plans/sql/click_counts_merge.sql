SELECT date_trunc('minute', logged_at) AS minute_start, user_country, website,
    count(*) AS clicks, sum(time_spent)::BIGINT AS total_time, max(logged_at) AS last_click_at
FROM all_clicks GROUP BY ALL
