-- Published advertiser-days that break the ranking's promises.
WITH r AS (
  SELECT 'top_ctr' AS model, (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d')::DATE END) AS date, advertiser_id, product_id, ctr AS metric,
         ctr < 0 AS bad FROM published_top_ctr
  UNION ALL
  SELECT 'top_views', (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d')::DATE END), advertiser_id, product_id, views::DOUBLE, views < 1 FROM published_top_views),
per_product AS (
  SELECT model, date, advertiser_id, product_id, count(*) AS n, count(DISTINCT metric) AS vals,
         bool_or(bad) AS bad
  FROM r GROUP BY ALL),
g AS (
  SELECT model, date, advertiser_id, sum(n) AS rows, max(n) AS max_n, max(vals) AS max_vals,
         bool_or(bad) AS bad
  FROM per_product GROUP BY ALL)
SELECT model, date, advertiser_id, 'over_20_rows' AS violation, rows::BIGINT AS rows FROM g WHERE rows > 20
UNION ALL SELECT model, date, advertiser_id, 'repeated_product', rows::BIGINT FROM g WHERE max_n > 1
UNION ALL SELECT model, date, advertiser_id, 'conflicting_metric', rows::BIGINT FROM g WHERE max_vals > 1
UNION ALL SELECT model, date, advertiser_id, 'bad_metric', rows::BIGINT FROM g WHERE bad
