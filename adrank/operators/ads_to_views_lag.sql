-- Correlation of week-on-week changes in impressions with later ones in views.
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
days AS (SELECT unnest(range(DATE '2024-05-01', DATE '2024-06-01', INTERVAL 1 DAY))::DATE AS date),
events AS (
  SELECT advertiser_id, date, 1 AS ads, 0 AS views FROM ads WHERE type = 'impression'
  UNION ALL SELECT advertiser_id, date, 0, 1 FROM pv),
inside AS (SELECT * FROM events JOIN days USING (date)),
daily AS (
  SELECT a.advertiser_id, d.date, coalesce(sum(ads), 0) AS ads, coalesce(sum(views), 0) AS views
  FROM (SELECT DISTINCT advertiser_id FROM inside) a CROSS JOIN days d
  LEFT JOIN inside e ON e.advertiser_id = a.advertiser_id AND e.date = d.date GROUP BY ALL),
changes AS (
  SELECT d.advertiser_id, d.date, d.ads - w.ads AS ads, d.views - w.views AS views
  FROM daily d JOIN daily w ON w.advertiser_id = d.advertiser_id AND w.date = d.date - 7)
SELECT x.advertiser_id, lag_days::INT AS lag_days, count(*) AS pairs,
       CASE WHEN min(x.ads) < max(x.ads) AND min(y.views) < max(y.views) THEN corr(x.ads, y.views) END AS correlation
FROM changes x CROSS JOIN (SELECT unnest(range(8)) AS lag_days)
JOIN changes y ON y.advertiser_id = x.advertiser_id AND y.date = x.date + lag_days::INT
GROUP BY x.advertiser_id, lag_days
