-- Rankings of advertiser-days that differ from those of the daily run at 06:00 UTC of the day after.
WITH ads AS (
  SELECT advertiser_id, product_id, type, ingested_at,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(date, '%Y-%m-%d')::DATE END AS date
  FROM ads_views
  WHERE product_id IS NOT NULL AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)),
pv AS (
  SELECT advertiser_id, product_id, ingested_at,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(date, '%Y-%m-%d')::DATE END AS date
  FROM product_views
  WHERE product_id IS NOT NULL AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)),
ctr AS (
  SELECT date, advertiser_id, product_id,
         count(*) FILTER (WHERE type = 'click')::DOUBLE / count(*) FILTER (WHERE type = 'impression') AS ctr
  FROM ads WHERE date IS NOT NULL GROUP BY date, advertiser_id, product_id
  HAVING count(*) FILTER (WHERE type = 'impression') > 0
  QUALIFY row_number() OVER (PARTITION BY date, advertiser_id ORDER BY ctr DESC, product_id) <= 20),
views AS (
  SELECT date, advertiser_id, product_id, count(*)::BIGINT AS views
  FROM pv WHERE date IS NOT NULL GROUP BY date, advertiser_id, product_id
  QUALIFY row_number() OVER (PARTITION BY date, advertiser_id ORDER BY views DESC, product_id) <= 20),
places AS (
  SELECT 'top_ctr' AS model, date, advertiser_id, product_id, ctr, NULL::BIGINT AS views FROM ctr
  UNION ALL
  SELECT 'top_views', date, advertiser_id, product_id, NULL, views FROM views),
ctr_first AS (
  SELECT date, advertiser_id, product_id,
         count(*) FILTER (WHERE type = 'click')::DOUBLE / count(*) FILTER (WHERE type = 'impression') AS ctr
  FROM ads WHERE date IS NOT NULL AND (ingested_at AT TIME ZONE 'UTC') < date + INTERVAL 30 HOUR GROUP BY date, advertiser_id, product_id
  HAVING count(*) FILTER (WHERE type = 'impression') > 0
  QUALIFY row_number() OVER (PARTITION BY date, advertiser_id ORDER BY ctr DESC, product_id) <= 20),
views_first AS (
  SELECT date, advertiser_id, product_id, count(*)::BIGINT AS views
  FROM pv WHERE date IS NOT NULL AND (ingested_at AT TIME ZONE 'UTC') < date + INTERVAL 30 HOUR GROUP BY date, advertiser_id, product_id
  QUALIFY row_number() OVER (PARTITION BY date, advertiser_id ORDER BY views DESC, product_id) <= 20),
places_first AS (
  SELECT 'top_ctr' AS model, date, advertiser_id, product_id, ctr, NULL::BIGINT AS views FROM ctr_first
  UNION ALL
  SELECT 'top_views', date, advertiser_id, product_id, NULL, views FROM views_first),
changed AS (
  SELECT DISTINCT model, date, advertiser_id
  FROM ((SELECT * FROM places EXCEPT SELECT * FROM places_first)
        UNION ALL (SELECT * FROM places_first EXCEPT SELECT * FROM places)))
SELECT p.* FROM places p JOIN changed USING (model, date, advertiser_id)
