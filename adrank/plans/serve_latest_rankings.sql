-- Per served day, the latest earlier ranking of each listed advertiser and model.
WITH stored AS (
  SELECT 'top_ctr' AS model, advertiser_id, product_id, ctr, NULL::BIGINT AS views,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(date, '%Y-%m-%d')::DATE END AS date
  FROM published_top_ctr
  UNION ALL
  SELECT 'top_views', advertiser_id, product_id, NULL, views,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(date, '%Y-%m-%d')::DATE END AS date
  FROM published_top_views),
listed AS (
  SELECT DISTINCT * FROM stored WHERE date IS NOT NULL AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)),
days AS (SELECT unnest(range(DATE '2024-04-02', DATE '2024-05-12', INTERVAL 1 DAY))::DATE AS served_on),
latest AS (
  SELECT served_on, model, advertiser_id, max(date) AS date
  FROM days JOIN listed ON date < served_on GROUP BY ALL)
SELECT served_on, advertiser_id, model, product_id, ctr, views, date AS ranked_on
FROM latest JOIN listed USING (model, advertiser_id, date)
