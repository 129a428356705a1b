SELECT activity_date, count(*) AS lines,
  count(*) FILTER (WHERE (CAST(timezone('UTC', exported_at) AS DATE) - activity_date) <= 2) AS on_time_lines, count(*) FILTER (WHERE (CAST(timezone('UTC', exported_at) AS DATE) - activity_date) > 2) AS late_lines,
  CAST(max((CAST(timezone('UTC', exported_at) AS DATE) - activity_date)) AS INTEGER) AS max_lag_days
FROM usage_records GROUP BY activity_date
