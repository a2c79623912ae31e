WITH {{history}}
done AS (SELECT 1)
SELECT interval_category, CAST(count(*) AS BIGINT) AS runs, avg(CASE WHEN finish <= 3 THEN 1.0 ELSE 0.0 END) AS top_three_rate,
       avg(finish) AS mean_finish
FROM history GROUP BY interval_category
