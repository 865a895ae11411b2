-- Ad events of active advertisers with a day from 2024-05-10 to 2024-05-16.
WITH ads AS (
  SELECT advertiser_id, product_id, type,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(date, '%Y-%m-%d')::DATE END AS date,
         ingested_at
  FROM ads_views)
SELECT * FROM ads
WHERE date BETWEEN DATE '2024-05-10' AND DATE '2024-05-16'
  AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
