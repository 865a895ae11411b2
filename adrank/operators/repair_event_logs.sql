-- Both logs with day, type and advertiser spelling mended; unusable rows left out.
WITH events AS (
  SELECT 'ads_views' AS source, advertiser_id, product_id, type, date, ingested_at FROM ads_views
  UNION ALL SELECT 'product_views', advertiser_id, product_id, NULL, date, ingested_at FROM product_views),
parts AS (
  SELECT *, regexp_extract(trim(date, ' '), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( 00:00:00)?$', ['y', 'm', 'd']) AS a,
         regexp_extract(trim(date, ' '), '^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})( 00:00:00)?$', ['y', 'm', 'd']) AS b,
         regexp_extract(trim(date, ' '), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( 00:00:00)?$', ['d', 'm', 'y']) AS c,
         translate(trim(type, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS kind
  FROM events),
mended AS (
  SELECT source, advertiser_id, product_id, ingested_at, CASE WHEN kind IN ('impression', 'click') THEN kind END AS type,
         try_strptime(greatest(a.y, b.y, c.y) || '-' || greatest(a.m, b.m, c.m) || '-' || greatest(a.d, b.d, c.d),
                      '%Y-%m-%d')::DATE AS date
  FROM parts),
entries AS (
  SELECT translate(trim(advertiser_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded,
         min(advertiser_id) AS entry
  FROM advertiser_ids GROUP BY ALL)
SELECT source, CASE WHEN m.advertiser_id IN (SELECT advertiser_id FROM advertiser_ids) THEN m.advertiser_id
                    ELSE coalesce(entry, m.advertiser_id) END AS advertiser_id,
       product_id, type, date, ingested_at
FROM mended m LEFT JOIN entries
  ON folded = translate(trim(m.advertiser_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
WHERE m.advertiser_id IS NOT NULL AND product_id IS NOT NULL AND date IS NOT NULL
  AND (source = 'product_views' OR type IS NOT NULL)
