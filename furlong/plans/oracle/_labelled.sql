{{clean_runs}}
finishes AS (SELECT race_id, horse, min(finish) AS finish FROM clean_runs GROUP BY race_id, horse),
labelled AS (
  SELECT s.method, s.race_id, s.horse_no, s.horse, s.score, f.finish,
         CASE WHEN f.finish <= 3 THEN 1 ELSE 0 END AS label
  FROM runner_scores s JOIN finishes f ON s.race_id = f.race_id AND s.horse = f.horse
),
