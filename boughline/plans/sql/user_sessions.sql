WITH paused AS (
    SELECT *, logged_at - lag(logged_at) OVER (PARTITION BY user_id ORDER BY logged_at) AS pause
    FROM all_clicks WHERE user_id <> ''
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 300 SECOND) OVER (PARTITION BY user_id ORDER BY logged_at) AS run
    FROM paused
)
SELECT user_id, min(logged_at) AS session_start, max(logged_at) AS session_end,
    first(website ORDER BY logged_at, line_id) AS entry_site, last(website ORDER BY logged_at, line_id) AS exit_site,
    count(*) AS clicks, count(DISTINCT website) AS websites, sum(time_spent)::BIGINT AS total_time
FROM numbered GROUP BY user_id, run
