-- Share of the catalog each model recommends, and the Gini coefficient of places per product.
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
catalog AS (
  SELECT advertiser_id, product_id FROM ads WHERE date IS NOT NULL
  UNION SELECT advertiser_id, product_id FROM pv WHERE date IS NOT NULL),
held AS (
  SELECT m.model, c.advertiser_id, c.product_id, count(p.date) AS x
  FROM catalog c CROSS JOIN (VALUES ('top_ctr'), ('top_views')) m(model)
  LEFT JOIN places p ON p.model = m.model AND p.advertiser_id = c.advertiser_id AND p.product_id = c.product_id
  GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY model, advertiser_id ORDER BY x) AS i,
         count(*) OVER (PARTITION BY model, advertiser_id) AS n
  FROM held)
SELECT model, advertiser_id, count(*) AS catalog_products, count(*) FILTER (WHERE x > 0) AS recommended_products,
       sum(x)::BIGINT AS places, count(*) FILTER (WHERE x > 0)::DOUBLE / count(*) AS coverage,
       sum((2 * i - n - 1) * x)::DOUBLE / nullif(count(*) * sum(x), 0) AS gini
FROM ranked GROUP BY model, advertiser_id
