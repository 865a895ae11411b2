-- Rows of both logs landing at or after 00:00 UTC of their day plus four days.
WITH r AS (
  SELECT 'ads_views' AS source, advertiser_id, product_id, type, (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d')::DATE END) AS date, ingested_at
  FROM ads_views
  UNION ALL
  SELECT 'product_views', advertiser_id, product_id, NULL, (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d')::DATE END), ingested_at FROM product_views)
SELECT * FROM r
WHERE date IS NOT NULL AND ingested_at >= (date + INTERVAL 4 DAY)::TIMESTAMP AT TIME ZONE 'UTC'
