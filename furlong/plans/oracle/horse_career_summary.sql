WITH {{clean_runs}}
done AS (SELECT 1)
SELECT horse, CAST(count(*) AS BIGINT) AS starts, CAST(count(CASE WHEN finish = 1 THEN 1 END) AS BIGINT) AS wins,
       CAST(count(CASE WHEN finish <= 3 THEN 1 END) AS BIGINT) AS top3, min(race_date) AS first_date, max(race_date) AS last_date,
       min(finish) AS best_finish, avg(finish) AS mean_finish
FROM clean_runs GROUP BY horse
