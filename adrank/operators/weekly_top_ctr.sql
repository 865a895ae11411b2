-- Top 20 products by CTR per active advertiser and Monday-based week.
WITH ads AS (
  SELECT advertiser_id, product_id, type,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(date, '%Y-%m-%d')::DATE END AS date
  FROM ads_views),
w AS (
  SELECT date_trunc('week', date)::DATE AS week_start, advertiser_id, product_id,
         count(*) FILTER (WHERE type = 'impression') AS impressions,
         count(*) FILTER (WHERE type = 'click') AS clicks
  FROM ads
  WHERE date IS NOT NULL AND advertiser_id IS NOT NULL AND product_id IS NOT NULL
    AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
  GROUP BY ALL)
SELECT week_start, advertiser_id, product_id, impressions::BIGINT AS impressions,
       clicks::BIGINT AS clicks, clicks::DOUBLE / impressions AS ctr
FROM w WHERE impressions >= 1
QUALIFY row_number() OVER (PARTITION BY week_start, advertiser_id
                           ORDER BY ctr DESC, product_id) <= 20
