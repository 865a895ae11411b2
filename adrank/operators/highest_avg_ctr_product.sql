-- Product with the highest plain mean of published CTR (ties: smallest product_id).
SELECT product_id, avg(ctr) AS avg_ctr
FROM published_top_ctr
GROUP BY product_id
ORDER BY avg_ctr DESC, product_id
LIMIT 1
