-- Published views rows of 2024-04-30 for listed advertisers, model echoed as asked.
SELECT advertiser_id, 'topViews' AS model, product_id, NULL::DOUBLE AS ctr,
       views::BIGINT AS views, DATE '2024-04-30' AS date
FROM published_top_views
WHERE date = '2024-04-30'
  AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
