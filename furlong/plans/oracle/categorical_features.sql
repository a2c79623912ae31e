WITH {{clean_runs}}
done AS (SELECT 1)
SELECT race_id, horse,
  COALESCE(going, 'nan') AS going, COALESCE(jockey, 'nan') AS jockey, COALESCE(race_class, 'nan') AS race_class,
  COALESCE(meeting, 'nan') AS meeting, COALESCE(surface, 'nan') AS surface,
  COALESCE(CAST(distance AS VARCHAR), 'nan') AS distance, COALESCE(sex, 'nan') AS sex,
  CASE WHEN age IS NULL THEN 'nan' WHEN age <= 2 THEN '2以下' WHEN age <= 6 THEN CAST(age AS VARCHAR) ELSE '7以上' END AS age_category
FROM clean_runs
