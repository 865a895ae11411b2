-- Published CTR rows of 2024-04-30 for listed advertisers, model echoed as asked.
SELECT advertiser_id, 'TopCTR' AS model, product_id, ctr, NULL::BIGINT AS views,
       DATE '2024-04-30' AS date
FROM published_top_ctr
WHERE date = '2024-04-30'
  AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
