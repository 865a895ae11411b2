-- Product with the largest single published view count (ties: smallest product_id).
SELECT product_id, max(views)::BIGINT AS max_views
FROM published_top_views
GROUP BY product_id
ORDER BY max_views DESC, product_id
LIMIT 1
