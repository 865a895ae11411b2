-- Ad events that can never be counted, with the first check they fail.
SELECT * FROM (
  SELECT advertiser_id, product_id, type, date, ingested_at,
         CASE WHEN advertiser_id IS NULL THEN 'null_advertiser'
              WHEN product_id IS NULL THEN 'null_product'
              WHEN type IS NULL OR type NOT IN ('impression', 'click') THEN 'bad_type'
              WHEN (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d')::DATE END) IS NULL THEN 'bad_date' END AS reason
  FROM ads_views)
WHERE reason IS NOT NULL
