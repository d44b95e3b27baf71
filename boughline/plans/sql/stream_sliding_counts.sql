SELECT window_start - to_seconds(back) AS window_start, website, sum(clicks)::BIGINT AS clicks
FROM (SELECT *, unnest(range(0, 60, 10)) AS back FROM site_windows) GROUP BY ALL
