SELECT user_id, activity_date, count(*) AS lines, count(DISTINCT record_id) AS distinct_records,
  count(*) - count(DISTINCT record_id) AS repeated_lines, min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at
FROM usage_records GROUP BY user_id, activity_date HAVING count(*) > 1
