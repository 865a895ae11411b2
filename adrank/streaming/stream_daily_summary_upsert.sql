-- Per active advertiser and day: impressions, clicks, views and CTR over every landed row.
WITH ads AS (SELECT advertiser_id, product_id, type, (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d')::DATE END) AS date FROM ads_views),
pv AS (SELECT advertiser_id, product_id, (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d')::DATE END) AS date FROM product_views),
a AS (SELECT date, advertiser_id, count(*) FILTER (WHERE type = 'impression') AS impressions,
             count(*) FILTER (WHERE type = 'click') AS clicks, 0 AS views
      FROM ads WHERE date IS NOT NULL AND advertiser_id IS NOT NULL AND product_id IS NOT NULL
        AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids) GROUP BY ALL),
v AS (SELECT date, advertiser_id, 0 AS impressions, 0 AS clicks, count(*) AS views
      FROM pv WHERE date IS NOT NULL AND advertiser_id IS NOT NULL AND product_id IS NOT NULL
        AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids) GROUP BY ALL),
s AS (SELECT date, advertiser_id, sum(impressions) AS impressions, sum(clicks) AS clicks,
             sum(views) AS views
      FROM (SELECT * FROM a UNION ALL SELECT * FROM v) GROUP BY ALL)
SELECT date, advertiser_id, impressions::BIGINT AS impressions, clicks::BIGINT AS clicks,
       views::BIGINT AS views,
       CASE WHEN impressions > 0 THEN clicks::DOUBLE / impressions END AS ctr
FROM s
