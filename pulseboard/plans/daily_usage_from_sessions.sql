WITH dedup AS (
  SELECT * FROM app_sessions QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY received_at) = 1
),
valid AS (
  SELECT session_id, user_id, CAST(timezone('UTC', started_at) AS DATE) AS activity_date,
    lower(trim(surface)) AS surface,
    (epoch_us(ended_at) - epoch_us(started_at)) / 60000000.0 AS duration
  FROM dedup
  WHERE user_id IS NOT NULL AND started_at IS NOT NULL AND ended_at IS NOT NULL AND ended_at >= started_at
)
SELECT user_id, activity_date, count(*) AS sessions, sum(duration) AS total_minutes,
  sum(CASE WHEN surface = 'reels' THEN duration ELSE 0 END) AS reels_minutes,
  sum(CASE WHEN surface = 'feed' THEN duration ELSE 0 END) AS feed_minutes,
  sum(duration) / count(*) AS avg_session_minutes
FROM valid GROUP BY user_id, activity_date
