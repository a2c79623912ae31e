WITH {{clean_runs}}
done AS (SELECT 1)
SELECT race_id, horse, year, CASE WHEN finish <= 3 THEN 1 ELSE 0 END AS label,
       CASE WHEN year < 2023 THEN 'train' ELSE 'test' END AS split
FROM clean_runs WHERE year <= 2023
