-- Published rows of both models dated 2024-04-23 or later for listed advertisers.
WITH c AS (
  SELECT advertiser_id, product_id, ctr, NULL::BIGINT AS views,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(date, '%Y-%m-%d')::DATE END AS date
  FROM published_top_ctr),
v AS (
  SELECT advertiser_id, product_id, NULL::DOUBLE AS ctr, views::BIGINT AS views,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(date, '%Y-%m-%d')::DATE END AS date
  FROM published_top_views)
SELECT * FROM (SELECT * FROM c UNION ALL SELECT * FROM v)
WHERE date >= DATE '2024-04-23'
  AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
