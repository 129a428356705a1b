WITH per_user AS (
  SELECT user_id, count(*) AS lines, count(DISTINCT activity_date) AS active_days
  FROM usage_records WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT user_id, lines, active_days, lines / (SELECT count(*) FROM usage_records) AS share,
  CAST(row_number() OVER (ORDER BY lines DESC, user_id ASC) AS INTEGER) AS rank_position
FROM per_user ORDER BY lines DESC, user_id ASC LIMIT 20
