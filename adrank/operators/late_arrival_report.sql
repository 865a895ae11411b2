-- Per log and day: rows, and rows landed at or after 06:00 UTC of the next day.
WITH r AS (
  SELECT 'ads_views' AS source, (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d')::DATE END) AS day, ingested_at FROM ads_views
  UNION ALL
  SELECT 'product_views', (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d')::DATE END), ingested_at FROM product_views)
SELECT source, day AS date, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE ingested_at >= (day + INTERVAL 1 DAY + INTERVAL 6 HOUR)::TIMESTAMP AT TIME ZONE 'UTC')::BIGINT AS late_rows
FROM r WHERE day IS NOT NULL
GROUP BY source, day
