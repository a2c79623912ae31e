WITH {{clean_runs}}
done AS (SELECT 1)
SELECT jockey, year, CAST(count(*) AS BIGINT) AS rides, CAST(count(CASE WHEN finish = 1 THEN 1 END) AS BIGINT) AS wins,
       CAST(count(CASE WHEN finish <= 3 THEN 1 END) AS BIGINT) AS top3,
       CAST(count(CASE WHEN finish <= 3 THEN 1 END) AS DOUBLE) / count(*) AS top_three_rate
FROM clean_runs GROUP BY jockey, year
