-- Every advertiser id seen anywhere: listed or not, and its rows in each log.
WITH ids AS (
  SELECT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL
  UNION SELECT advertiser_id FROM ads_views WHERE advertiser_id IS NOT NULL
  UNION SELECT advertiser_id FROM product_views WHERE advertiser_id IS NOT NULL),
a AS (SELECT advertiser_id, count(*) AS n FROM ads_views GROUP BY 1),
p AS (SELECT advertiser_id, count(*) AS n FROM product_views GROUP BY 1)
SELECT ids.advertiser_id,
       ids.advertiser_id IN (SELECT advertiser_id FROM advertiser_ids) AS listed,
       coalesce(a.n, 0)::BIGINT AS ad_events, coalesce(p.n, 0)::BIGINT AS product_views
FROM ids LEFT JOIN a USING (advertiser_id) LEFT JOIN p USING (advertiser_id)
