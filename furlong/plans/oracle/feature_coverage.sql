WITH {{history}}
done AS (SELECT 1)
SELECT CAST(count(*) AS BIGINT) AS runs, CAST(count(best_final_3f) AS BIGINT) AS covered,
       CASE WHEN count(*) > 0 THEN 100.0 * count(best_final_3f) / count(*) END AS pct_covered,
       min(best_final_3f) AS min_best_final_3f, avg(best_final_3f) AS mean_best_final_3f, max(best_final_3f) AS max_best_final_3f
FROM history
