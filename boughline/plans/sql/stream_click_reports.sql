SELECT window_start, website, clicks, users, total_time / clicks AS avg_time,
    row_number() OVER (PARTITION BY window_start ORDER BY clicks DESC, website) = 1 AS is_top,
    row_number() OVER (PARTITION BY window_start ORDER BY clicks, website) = 1 AS is_bottom
FROM site_windows
