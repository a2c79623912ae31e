WITH names AS (
  SELECT TRY_CAST(trim(race_id) AS BIGINT) AS race_id, TRY_CAST(trim(horse_no) AS INTEGER) AS horse_no, min(horse) AS result_horse
  FROM result_rows
  WHERE TRY_CAST(trim(race_id) AS BIGINT) IS NOT NULL AND TRY_CAST(trim(horse_no) AS INTEGER) IS NOT NULL
  GROUP BY 1, 2
)
SELECT s.method, s.race_id, s.horse_no, n.result_horse,
       CASE WHEN n.result_horse IS NULL THEN NULL ELSE n.result_horse = s.horse END AS agrees
FROM runner_scores s LEFT JOIN names n ON s.race_id = n.race_id AND s.horse_no = n.horse_no
