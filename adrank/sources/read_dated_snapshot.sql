-- The 2024-05-20 partition of the snapshot of active advertisers' ad events.
SELECT advertiser_id, product_id, type, DATE '2024-05-20' AS date, ingested_at
FROM ads_views
WHERE date = '2024-05-20'
  AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
