-- Views top 20 per active advertiser and day from on-time rows.
WITH pv AS (
  SELECT advertiser_id, product_id, (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d')::DATE END) AS date, ingested_at FROM product_views),
counts AS (
  SELECT date, advertiser_id, product_id, count(*)::BIGINT AS views FROM pv
  WHERE date IS NOT NULL AND advertiser_id IS NOT NULL AND product_id IS NOT NULL
    AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
    AND ingested_at < (date + INTERVAL 4 DAY)::TIMESTAMP AT TIME ZONE 'UTC'
  GROUP BY date, advertiser_id, product_id)
SELECT * FROM counts
QUALIFY row_number() OVER (PARTITION BY date, advertiser_id ORDER BY views DESC, product_id) <= 20
