WITH shown AS (
    SELECT DISTINCT ancestor_id, website FROM closure JOIN node_settings USING (node_id) WHERE website IS NOT NULL
)
SELECT ancestor_id AS node_id, count(DISTINCT website) AS websites, count(user_id) AS clicks,
    count(DISTINCT user_id) AS users
FROM shown LEFT JOIN us_clicks USING (website) GROUP BY ancestor_id
