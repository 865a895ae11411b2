-- The 20 best-CTR products of each active advertiser on 2024-05-31.
WITH counted AS (
  SELECT * FROM ads_views
  WHERE date = '2024-05-31' AND advertiser_id IS NOT NULL AND product_id IS NOT NULL
    AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)),
i AS (SELECT advertiser_id, product_id, count(*) AS n FROM counted
      WHERE type = 'impression' GROUP BY ALL),
c AS (SELECT advertiser_id, product_id, count(*) AS n FROM counted
      WHERE type = 'click' GROUP BY ALL)
SELECT DATE '2024-05-31' AS date, i.advertiser_id, i.product_id,
       coalesce(c.n, 0)::DOUBLE / i.n AS ctr
FROM i LEFT JOIN c USING (advertiser_id, product_id)
QUALIFY row_number() OVER (PARTITION BY i.advertiser_id ORDER BY ctr DESC, i.product_id) <= 20
