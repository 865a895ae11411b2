-- Product-days with CTR below half of the previous seven days' CTR (20+ impressions that day,
-- 50+ impressions and some clicks over the previous seven days).
WITH ads AS (
  SELECT advertiser_id, product_id, type,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(date, '%Y-%m-%d')::DATE END AS date
  FROM ads_views),
pv AS (
  SELECT advertiser_id, product_id,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(date, '%Y-%m-%d')::DATE END AS date
  FROM product_views),
ad_counts AS (
  SELECT date, advertiser_id, product_id,
         count(*) FILTER (WHERE type = 'impression') AS impressions,
         count(*) FILTER (WHERE type = 'click') AS clicks
  FROM ads
  WHERE date IS NOT NULL AND advertiser_id IS NOT NULL AND product_id IS NOT NULL
    AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
  GROUP BY ALL),
top_ctr AS (
  SELECT date, advertiser_id, product_id, clicks::DOUBLE / impressions AS ctr
  FROM ad_counts WHERE impressions >= 1
  QUALIFY row_number() OVER (PARTITION BY date, advertiser_id ORDER BY ctr DESC, product_id) <= 20),
top_views AS (
  SELECT date, advertiser_id, product_id, count(*)::BIGINT AS views
  FROM pv
  WHERE date IS NOT NULL AND advertiser_id IS NOT NULL AND product_id IS NOT NULL
    AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
  GROUP BY date, advertiser_id, product_id
  QUALIFY row_number() OVER (PARTITION BY date, advertiser_id ORDER BY views DESC, product_id) <= 20),
pub_ctr AS (
  SELECT advertiser_id, product_id, ctr,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(date, '%Y-%m-%d')::DATE END AS date
  FROM published_top_ctr),
pub_views AS (
  SELECT advertiser_id, product_id, views::BIGINT AS views,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(date, '%Y-%m-%d')::DATE END AS date
  FROM published_top_views),
rankings AS (
  SELECT 'top_ctr' AS model, date, advertiser_id, product_id, ctr, NULL::BIGINT AS views FROM top_ctr
  UNION ALL
  SELECT 'top_views', date, advertiser_id, product_id, NULL::DOUBLE, views FROM top_views)
, d AS (SELECT * FROM ad_counts WHERE impressions > 0 OR clicks > 0),
t AS (
  SELECT a.date, a.advertiser_id, a.product_id, a.impressions, a.clicks,
         (SELECT sum(b.impressions) FROM d b WHERE b.advertiser_id = a.advertiser_id
            AND b.product_id = a.product_id AND b.date BETWEEN a.date - 7 AND a.date - 1) AS ti,
         (SELECT sum(b.clicks) FROM d b WHERE b.advertiser_id = a.advertiser_id
            AND b.product_id = a.product_id AND b.date BETWEEN a.date - 7 AND a.date - 1) AS tc
  FROM d a WHERE a.impressions >= 20)
SELECT date, advertiser_id, product_id, impressions::BIGINT AS impressions, clicks::BIGINT AS clicks,
       clicks::DOUBLE / impressions AS ctr, ti::BIGINT AS trailing_impressions,
       tc::BIGINT AS trailing_clicks, tc::DOUBLE / ti AS trailing_ctr
FROM t
WHERE ti >= 50 AND tc > 0 AND clicks::DOUBLE / impressions < 0.5 * (tc::DOUBLE / ti)
