-- The next day's clicks covered by each ranking.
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
clicks AS (
  SELECT date - 1 AS date, advertiser_id, product_id, count(*) AS clicks
  FROM ads WHERE date IS NOT NULL AND type = 'click' GROUP BY ALL),
totals AS (SELECT date::DATE AS date, advertiser_id, sum(clicks)::BIGINT AS next_day_clicks FROM clicks GROUP BY ALL)
SELECT model, p.date, p.advertiser_id, count(*) AS recommended, count(c.clicks) AS clicked,
       any_value(next_day_clicks) AS next_day_clicks, coalesce(sum(c.clicks), 0)::BIGINT AS covered_clicks,
       coalesce(sum(c.clicks), 0)::DOUBLE / any_value(next_day_clicks) AS covered_share
FROM places p JOIN totals t USING (date, advertiser_id)
LEFT JOIN clicks c ON c.date = p.date AND c.advertiser_id = p.advertiser_id AND c.product_id = p.product_id
GROUP BY model, p.date, p.advertiser_id
