-- The product-view log with the day text parsed strictly.
SELECT advertiser_id, product_id,
       CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(date, '%Y-%m-%d')::DATE END AS date,
       ingested_at
FROM product_views
