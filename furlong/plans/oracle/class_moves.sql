WITH {{history}}
done AS (SELECT 1)
SELECT last_class, race_class, CAST(count(*) AS BIGINT) AS runs, avg(CASE WHEN finish <= 3 THEN 1.0 ELSE 0.0 END) AS top_three_rate
FROM history WHERE has_prev_race_data = 1 GROUP BY last_class, race_class
