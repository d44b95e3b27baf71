WITH steps AS (
    SELECT user_id, website AS to_site,
        lag(website) OVER (PARTITION BY user_id ORDER BY logged_at, line_id) AS from_site
    FROM all_clicks WHERE user_id <> ''
)
SELECT from_site, to_site, count(*) AS moves, count(DISTINCT user_id) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY from_site) AS share
FROM steps WHERE from_site <> to_site GROUP BY from_site, to_site
