SELECT user_country, network_name, website,
    count(*) AS clicks, count(DISTINCT user_id) AS users, sum(time_spent)::BIGINT AS total_time
FROM all_clicks GROUP BY CUBE (user_country, network_name, website) HAVING count(*) > 0
