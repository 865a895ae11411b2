-- Day with the most published views in total (ties: earliest day).
SELECT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(date, '%Y-%m-%d')::DATE END AS date,
       sum(views)::BIGINT AS total_views
FROM published_top_views
GROUP BY 1
ORDER BY total_views DESC, date
LIMIT 1
