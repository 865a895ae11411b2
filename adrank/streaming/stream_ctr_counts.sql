-- On-time impressions, clicks and CTR per active advertiser's product and day.
WITH ads AS (
  SELECT advertiser_id, product_id, type, (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d')::DATE END) AS date, ingested_at FROM ads_views),
on_time AS (
  SELECT * FROM ads
  WHERE date IS NOT NULL AND advertiser_id IS NOT NULL AND product_id IS NOT NULL
    AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
    AND ingested_at < (date + INTERVAL 4 DAY)::TIMESTAMP AT TIME ZONE 'UTC'),
counts AS (
  SELECT date, advertiser_id, product_id,
         count(*) FILTER (WHERE type = 'impression') AS impressions,
         count(*) FILTER (WHERE type = 'click') AS clicks
  FROM on_time GROUP BY date, advertiser_id, product_id)
SELECT date, advertiser_id, product_id, impressions::BIGINT AS impressions, clicks::BIGINT AS clicks,
       clicks::DOUBLE / impressions AS ctr
FROM counts WHERE impressions >= 1
