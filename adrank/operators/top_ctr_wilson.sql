-- Top 20 products per active advertiser and day by the lower Wilson bound (z = 1.96) of CTR,
-- ordered on the bound rounded to 12 decimals so floating-point noise does not break ties.
WITH ads AS (
  SELECT advertiser_id, product_id, type,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(date, '%Y-%m-%d')::DATE END AS date
  FROM ads_views),
c AS (
  SELECT date, advertiser_id, product_id,
         count(*) FILTER (WHERE type = 'impression') AS n,
         count(*) FILTER (WHERE type = 'click') AS c
  FROM ads
  WHERE date IS NOT NULL AND advertiser_id IS NOT NULL AND product_id IS NOT NULL
    AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
  GROUP BY date, advertiser_id, product_id),
s AS (
  SELECT *, least(c::DOUBLE / n, 1.0) AS p FROM c WHERE n >= 1)
SELECT date, advertiser_id, product_id, n::BIGINT AS impressions, c::BIGINT AS clicks,
       (p + 1.96 * 1.96 / (2.0 * n)
        - 1.96 * sqrt(p * (1 - p) / n + 1.96 * 1.96 / (4.0 * n * n))) / (1 + 1.96 * 1.96 / n) AS score
FROM s
QUALIFY row_number() OVER (PARTITION BY date, advertiser_id ORDER BY round(score, 12) DESC, product_id) <= 20
