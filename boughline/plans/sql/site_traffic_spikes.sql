SELECT w.window_start, w.website, w.clicks, coalesce(sum(earlier.clicks), 0)::BIGINT AS prior_clicks
FROM site_windows w
LEFT JOIN site_windows earlier ON earlier.website = w.website
    AND earlier.window_start >= w.window_start - INTERVAL 5 MINUTE AND earlier.window_start < w.window_start
WHERE w.clicks >= 5
GROUP BY w.window_start, w.website, w.clicks HAVING 30 * w.clicks > 4 * prior_clicks
