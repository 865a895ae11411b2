-- Share of all ad events (null advertisers in the total) held by each advertiser id.
SELECT advertiser_id, count(*)::BIGINT AS rows,
       count(*)::DOUBLE / (SELECT count(*) FROM ads_views) AS share
FROM ads_views WHERE advertiser_id IS NOT NULL
GROUP BY advertiser_id
