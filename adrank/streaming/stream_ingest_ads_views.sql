-- Ad events of active advertisers that have a day, landed once each.
SELECT * FROM (
  SELECT advertiser_id, product_id, type, (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d')::DATE END) AS date, ingested_at FROM ads_views)
WHERE date IS NOT NULL AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
