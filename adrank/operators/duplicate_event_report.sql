-- Ad events stored more than once with all five columns equal, and their copies.
SELECT advertiser_id, product_id, type, date, ingested_at, count(*)::BIGINT AS copies
FROM ads_views
GROUP BY advertiser_id, product_id, type, date, ingested_at
HAVING count(*) > 1
