WITH per_export AS (
  SELECT export_id, count(*) AS lines FROM usage_records GROUP BY export_id
),
files AS (
  SELECT m.export_id, m.source_system, CAST(date_trunc('week', timezone('UTC', m.cut_at)) AS DATE) AS week_start,
    (epoch_us(m.delivered_at) - epoch_us(m.cut_at)) / 3600000000.0 AS delay_hours, p.lines
  FROM usage_exports m LEFT JOIN per_export p ON m.export_id = p.export_id
)
SELECT source_system, week_start, count(*) AS files, count(*) FILTER (WHERE delay_hours > 24) AS late_files,
  max(delay_hours) AS max_delay_hours, CAST(coalesce(sum(lines), 0) AS BIGINT) AS lines,
  count(*) FILTER (WHERE delay_hours > 24) / count(*) AS late_share
FROM files GROUP BY source_system, week_start
