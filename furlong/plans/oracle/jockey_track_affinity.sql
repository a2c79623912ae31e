WITH {{clean_runs}}
pairs AS (
  SELECT jockey, CAST((race_id // 1000000) % 10000 AS INTEGER) AS venue, count(*) AS rides,
         count(CASE WHEN finish <= 3 THEN 1 END) AS top3
  FROM clean_runs GROUP BY 1, 2
),
overall AS (SELECT jockey, CAST(sum(top3) AS DOUBLE) / sum(rides) AS overall_rate FROM pairs GROUP BY 1)
SELECT p.jockey, p.venue, CAST(p.rides AS BIGINT) AS rides, CAST(p.top3 AS BIGINT) AS top3,
       CAST(p.top3 AS DOUBLE) / p.rides AS top_three_rate, o.overall_rate,
       CAST(p.top3 AS DOUBLE) / p.rides - o.overall_rate AS lift
FROM pairs p JOIN overall o ON p.jockey IS NOT DISTINCT FROM o.jockey
