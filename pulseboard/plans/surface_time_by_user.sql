WITH dedup AS (
  SELECT * FROM app_sessions QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY received_at) = 1
),
valid AS (
  SELECT session_id, user_id, CAST(timezone('UTC', started_at) AS DATE) AS activity_date,
    lower(trim(surface)) AS surface,
    (epoch_us(ended_at) - epoch_us(started_at)) / 60000000.0 AS duration
  FROM dedup
  WHERE user_id IS NOT NULL AND started_at IS NOT NULL AND ended_at IS NOT NULL AND ended_at >= started_at
),
per_user AS (
  SELECT user_id,
    sum(CASE WHEN surface = 'reels' THEN duration ELSE 0 END) AS reels_minutes,
    sum(CASE WHEN surface = 'feed' THEN duration ELSE 0 END) AS feed_minutes,
    sum(CASE WHEN surface = 'stories' THEN duration ELSE 0 END) AS stories_minutes,
    sum(CASE WHEN surface = 'explore' THEN duration ELSE 0 END) AS explore_minutes,
    sum(CASE WHEN surface = 'messages' THEN duration ELSE 0 END) AS messages_minutes,
    sum(CASE WHEN surface IN ('reels','feed','stories','explore','messages') THEN 0 ELSE duration END) AS other_minutes
  FROM valid GROUP BY user_id
)
SELECT *, reels_minutes + feed_minutes + stories_minutes + explore_minutes + messages_minutes + other_minutes AS total_minutes,
  CASE WHEN reels_minutes + feed_minutes + stories_minutes + explore_minutes + messages_minutes + other_minutes <> 0
       THEN reels_minutes / (reels_minutes + feed_minutes + stories_minutes + explore_minutes + messages_minutes + other_minutes) END AS reels_share
FROM per_user
