-- Distinct rows of both published tables in one typed table.
SELECT DISTINCT * FROM (
  SELECT 'top_ctr' AS model,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(date, '%Y-%m-%d')::DATE END AS date,
         advertiser_id, product_id, ctr, NULL::BIGINT AS views
  FROM published_top_ctr
  UNION ALL
  SELECT 'top_views',
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(date, '%Y-%m-%d')::DATE END,
         advertiser_id, product_id, NULL::DOUBLE, views::BIGINT
  FROM published_top_views)
