SELECT window_start, website, clicks, '(' || website || ',' || clicks || ')' AS out_line FROM site_windows
