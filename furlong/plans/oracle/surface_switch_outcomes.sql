WITH {{clean_runs}}
races AS (SELECT horse, race_date, race_id, min(surface) AS surface FROM clean_runs GROUP BY ALL),
latest AS (
  SELECT horse, race_date, race_id, lag(surface) OVER (PARTITION BY horse ORDER BY race_date, race_id) AS last_surface FROM races
),
moves AS (
  SELECT l.last_surface, r.surface, count(*) AS runs, avg(CASE WHEN r.finish <= 3 THEN 1.0 ELSE 0.0 END) AS top_three_rate
  FROM clean_runs r JOIN latest l ON l.horse = r.horse AND l.race_date = r.race_date AND l.race_id = r.race_id
  WHERE r.surface IN ('芝', 'ダ') AND l.last_surface IN ('芝', 'ダ') GROUP BY ALL
)
SELECT m.last_surface, m.surface, m.runs, m.top_three_rate, s.top_three_rate AS same_surface_rate,
       m.top_three_rate - s.top_three_rate AS difference
FROM moves m LEFT JOIN moves s ON s.last_surface = m.surface AND s.surface = m.surface
