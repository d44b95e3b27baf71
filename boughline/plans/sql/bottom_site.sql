SELECT window_start, website, clicks FROM site_windows
QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY clicks, website) = 1
