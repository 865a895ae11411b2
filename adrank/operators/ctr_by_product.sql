-- Impressions, clicks and CTR per active advertiser's product and day (impressions >= 1),
-- written as two separate counts and a left join.
WITH ads AS (
  SELECT advertiser_id, product_id, type,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(date, '%Y-%m-%d')::DATE END AS date
  FROM ads_views),
counted AS (
  SELECT * FROM ads
  WHERE date IS NOT NULL AND advertiser_id IS NOT NULL AND product_id IS NOT NULL
    AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)),
i AS (SELECT date, advertiser_id, product_id, count(*) AS n FROM counted
      WHERE type = 'impression' GROUP BY ALL),
c AS (SELECT date, advertiser_id, product_id, count(*) AS n FROM counted
      WHERE type = 'click' GROUP BY ALL)
SELECT i.date, i.advertiser_id, i.product_id, i.n::BIGINT AS impressions,
       coalesce(c.n, 0)::BIGINT AS clicks, coalesce(c.n, 0)::DOUBLE / i.n AS ctr
FROM i LEFT JOIN c USING (date, advertiser_id, product_id)
