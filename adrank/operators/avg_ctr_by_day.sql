-- Plain mean of published CTR per day, newest first.
SELECT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(date, '%Y-%m-%d')::DATE END AS date,
       avg(ctr) AS avg_ctr
FROM published_top_ctr
GROUP BY 1
ORDER BY date DESC
