WITH caps AS (
  SELECT TRY_CAST(trim(race_id) AS BIGINT) AS race_id, captured_at, arg_max(odds, received_at) AS odds
  FROM (SELECT DISTINCT * FROM odds_snapshots) GROUP BY 1, 2
),
entries AS (
  SELECT race_id, captured_at, e.horse_no AS horse_no, e.win_odds AS win_odds
  FROM (SELECT race_id, captured_at, unnest(odds) AS e FROM caps)
  WHERE e.horse_no IS NOT NULL AND e.win_odds IS NOT NULL
),
agg AS (
  SELECT race_id, horse_no, arg_min(win_odds, captured_at) AS first_odds, arg_max(win_odds, captured_at) AS last_odds,
         count(DISTINCT captured_at) AS captures
  FROM entries GROUP BY race_id, horse_no
)
SELECT race_id, horse_no, first_odds, last_odds, last_odds / first_odds AS drift_ratio, CAST(captures AS BIGINT) AS captures FROM agg
