-- Published CTR rows against rankings recomputed from the logs, on shared days.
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
, pub AS (SELECT DISTINCT date, advertiser_id, product_id, ctr FROM pub_ctr),
shared AS (SELECT DISTINCT date FROM pub INTERSECT SELECT DISTINCT date FROM top_ctr),
p AS (SELECT * FROM pub WHERE date IN (SELECT date FROM shared)),
c AS (SELECT * FROM top_ctr WHERE date IN (SELECT date FROM shared))
SELECT p.date, p.advertiser_id, p.product_id, p.ctr AS published_ctr, c.ctr AS computed_ctr,
       CASE WHEN c.ctr IS NULL THEN 'published_only' ELSE 'different' END AS status
FROM p LEFT JOIN c USING (date, advertiser_id, product_id)
WHERE c.ctr IS NULL OR abs(c.ctr - p.ctr) > 1e-9
UNION ALL
SELECT c.date, c.advertiser_id, c.product_id, NULL, c.ctr, 'computed_only'
FROM c WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.date = c.date AND p.advertiser_id = c.advertiser_id
                                           AND p.product_id = c.product_id)
