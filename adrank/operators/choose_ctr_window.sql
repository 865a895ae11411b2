-- Clicks covered by CTR rankings over the last 1, 3, 7 and 14 days, per advertiser.
WITH ads AS (
  SELECT advertiser_id, product_id, type, ingested_at,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(date, '%Y-%m-%d')::DATE END AS date
  FROM ads_views
  WHERE product_id IS NOT NULL AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)),
days AS (SELECT unnest(range(DATE '2024-05-14', DATE '2024-05-31', INTERVAL 1 DAY))::DATE AS day),
windows AS (SELECT unnest([1, 3, 7, 14]) AS window_days),
places AS (
  SELECT window_days, day, advertiser_id, product_id,
         count(*) FILTER (WHERE type = 'click')::DOUBLE / count(*) FILTER (WHERE type = 'impression') AS ctr
  FROM days CROSS JOIN windows JOIN ads ON ads.date BETWEEN day - window_days + 1 AND day
  GROUP BY window_days, day, advertiser_id, product_id
  HAVING count(*) FILTER (WHERE type = 'impression') > 0
  QUALIFY row_number() OVER (PARTITION BY window_days, day, advertiser_id ORDER BY ctr DESC, product_id) <= 20),
clicks AS (
  SELECT (date - 1)::DATE AS day, advertiser_id, product_id, count(*) AS clicks
  FROM ads JOIN days ON date - 1 = day WHERE type = 'click' GROUP BY ALL),
covered AS (
  SELECT advertiser_id, window_days, sum(clicks)::BIGINT AS next_day_clicks,
         coalesce(sum(clicks) FILTER (WHERE p.ctr IS NOT NULL), 0)::BIGINT AS covered_clicks
  FROM clicks CROSS JOIN windows LEFT JOIN places p USING (window_days, day, advertiser_id, product_id)
  GROUP BY ALL)
SELECT advertiser_id, window_days::INT AS window_days, next_day_clicks, covered_clicks,
       covered_clicks::DOUBLE / next_day_clicks AS covered_share,
       row_number() OVER (PARTITION BY advertiser_id ORDER BY covered_clicks DESC, window_days) = 1 AS best
FROM covered
