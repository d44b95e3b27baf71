SELECT line_id, log_name, raw_line, reason, count(*) AS copies FROM log_lines WHERE reason IS NOT NULL GROUP BY ALL
