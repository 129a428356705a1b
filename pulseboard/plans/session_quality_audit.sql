WITH per_session AS (
  SELECT session_id, count(*) AS copies, any_value(started_at) AS started_at, any_value(ended_at) AS ended_at,
    any_value(user_id) AS user_id, any_value(received_at) AS received_at
  FROM app_sessions GROUP BY session_id
)
SELECT CAST(timezone('UTC', started_at) AS DATE) AS session_date, CAST(sum(copies) AS BIGINT) AS lines, count(*) AS distinct_sessions,
  CAST(sum(copies) - count(*) AS BIGINT) AS repeated_lines,
  count(*) FILTER (WHERE ended_at IS NULL) AS unclosed,
  count(*) FILTER (WHERE ended_at < started_at) AS backwards,
  count(*) FILTER (WHERE user_id IS NULL) AS no_user,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(started_at) > 259200000000) AS late
FROM per_session GROUP BY 1
