SELECT window_start, website, users FROM site_windows
