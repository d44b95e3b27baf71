SELECT window_start, website, clicks FROM site_windows
