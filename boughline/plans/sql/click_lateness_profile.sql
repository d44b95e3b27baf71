WITH compared AS (
    SELECT log_name, epoch_us(max(logged_at) OVER (ORDER BY line_id)) - epoch_us(logged_at) AS late
    FROM (SELECT DISTINCT line_id, log_name, logged_at FROM log_lines)
)
SELECT log_name, count(*) AS line_count, count(*) FILTER (late > 10e6) AS over_10s,
    count(*) FILTER (late > 120e6) AS over_2min, count(*) FILTER (late > 600e6) AS over_10min,
    max(late) AS max_late_micros
FROM compared GROUP BY log_name
