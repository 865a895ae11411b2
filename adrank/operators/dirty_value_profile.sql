-- Nulls and unusable values per column of both logs.
WITH a AS (SELECT *, (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d')::DATE END) AS day FROM ads_views),
p AS (SELECT *, (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d')::DATE END) AS day FROM product_views),
counts AS (
  SELECT 'ads_views' AS source, 'advertiser_id' AS column_name, 'null' AS problem, count(*) FILTER (WHERE advertiser_id IS NULL) AS rows FROM a
  UNION ALL SELECT 'ads_views', 'product_id', 'null', count(*) FILTER (WHERE product_id IS NULL) FROM a
  UNION ALL SELECT 'ads_views', 'type', 'null', count(*) FILTER (WHERE type IS NULL) FROM a
  UNION ALL SELECT 'ads_views', 'date', 'null', count(*) FILTER (WHERE date IS NULL) FROM a
  UNION ALL SELECT 'ads_views', 'type', 'bad_value', count(*) FILTER (WHERE type IS NOT NULL AND type NOT IN ('impression', 'click')) FROM a
  UNION ALL SELECT 'ads_views', 'date', 'bad_value', count(*) FILTER (WHERE date IS NOT NULL AND day IS NULL) FROM a
  UNION ALL SELECT 'product_views', 'advertiser_id', 'null', count(*) FILTER (WHERE advertiser_id IS NULL) FROM p
  UNION ALL SELECT 'product_views', 'product_id', 'null', count(*) FILTER (WHERE product_id IS NULL) FROM p
  UNION ALL SELECT 'product_views', 'date', 'null', count(*) FILTER (WHERE date IS NULL) FROM p
  UNION ALL SELECT 'product_views', 'date', 'bad_value', count(*) FILTER (WHERE date IS NOT NULL AND day IS NULL) FROM p)
SELECT source, column_name, problem, rows::BIGINT AS rows FROM counts WHERE rows >= 1
