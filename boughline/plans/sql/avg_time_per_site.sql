SELECT window_start, website, clicks, total_time, total_time / clicks AS avg_time FROM site_windows
