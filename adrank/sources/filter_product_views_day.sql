-- Product views of active advertisers whose day text is exactly 2024-05-30.
SELECT advertiser_id, product_id, DATE '2024-05-30' AS date, ingested_at
FROM product_views
WHERE date = '2024-05-30'
  AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
