WITH counts AS (
    SELECT date_trunc('hour', logged_at) AS hour_start, user_country, website, count(*) AS clicks
    FROM all_clicks GROUP BY ALL
)
SELECT hour_start, user_country, (row_number() OVER (peers ORDER BY clicks DESC, website))::INT AS place,
    website, clicks, clicks / sum(clicks) OVER peers AS share
FROM counts WINDOW peers AS (PARTITION BY hour_start, user_country) QUALIFY place <= 5
