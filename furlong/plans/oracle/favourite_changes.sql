WITH caps AS (
  SELECT TRY_CAST(trim(race_id) AS BIGINT) AS race_id, captured_at, arg_max(odds, received_at) AS odds
  FROM (SELECT DISTINCT * FROM odds_snapshots) GROUP BY 1, 2
),
entries AS (SELECT race_id, captured_at, unnest(odds) AS e FROM caps),
fav AS (
  SELECT race_id, captured_at, arg_min(e.horse_no, {'o': e.win_odds, 'h': e.horse_no}) AS favourite
  FROM entries WHERE e.win_odds IS NOT NULL AND e.horse_no IS NOT NULL GROUP BY race_id, captured_at
),
seq AS (SELECT *, lag(favourite) OVER (PARTITION BY race_id ORDER BY captured_at) AS prev FROM fav)
SELECT race_id, CAST(count(*) AS BIGINT) AS captures,
       arg_min(favourite, captured_at) AS first_favourite, arg_max(favourite, captured_at) AS last_favourite,
       CAST(count(CASE WHEN prev IS NOT NULL AND prev <> favourite THEN 1 END) AS BIGINT) AS changes
FROM seq GROUP BY race_id
