WITH dedup AS (
  SELECT * FROM app_sessions QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY received_at) = 1
)
SELECT to_timestamp(floor(epoch(started_at) / 3600) * 3600) AS window_start, lower(trim(surface)) AS surface,
  count(DISTINCT user_id) AS active_users, count(DISTINCT session_id) AS sessions
FROM dedup WHERE user_id IS NOT NULL GROUP BY 1, 2
