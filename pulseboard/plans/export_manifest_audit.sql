WITH per_export AS (
  SELECT export_id, count(*) AS line_count, count(DISTINCT record_id) AS distinct_records,
    min(activity_date) AS first_activity_date, max(activity_date) AS last_activity_date,
    count(*) FILTER (WHERE (CAST(timezone('UTC', exported_at) AS DATE) - activity_date) > 2) AS late_lines
  FROM usage_records GROUP BY export_id
)
SELECT coalesce(m.export_id, p.export_id) AS export_id, m.export_id IS NOT NULL AS in_manifest,
  CAST(coalesce(p.line_count, 0) AS BIGINT) AS line_count, CAST(coalesce(p.distinct_records, 0) AS BIGINT) AS distinct_records,
  CAST(coalesce(p.line_count, 0) - coalesce(p.distinct_records, 0) AS BIGINT) AS repeated_lines,
  p.first_activity_date, p.last_activity_date,
  (epoch_us(m.delivered_at) - epoch_us(m.cut_at)) / 3600000000.0 AS delivery_delay_hours,
  CAST(coalesce(p.late_lines, 0) AS BIGINT) AS late_lines
FROM usage_exports m FULL OUTER JOIN per_export p ON m.export_id = p.export_id
