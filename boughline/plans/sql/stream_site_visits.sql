WITH paused AS (
    SELECT *, logged_at - lag(logged_at) OVER (PARTITION BY user_id, website ORDER BY logged_at) AS pause
    FROM us_clicks WHERE user_id <> ''
), numbered AS (
    SELECT *,
        count(*) FILTER (pause > INTERVAL 60 SECOND) OVER (PARTITION BY user_id, website ORDER BY logged_at) AS run
    FROM paused
)
SELECT user_id, website, min(logged_at) AS visit_start, max(logged_at) AS visit_end,
    count(*) AS clicks, sum(time_spent)::BIGINT AS total_time
FROM numbered GROUP BY user_id, website, run
