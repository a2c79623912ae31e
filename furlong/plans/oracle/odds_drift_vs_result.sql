WITH {{clean_runs}}
caps AS (
  SELECT TRY_CAST(trim(race_id) AS BIGINT) AS race_id, captured_at, arg_max(odds, received_at) AS odds
  FROM (SELECT DISTINCT * FROM odds_snapshots) GROUP BY 1, 2
),
entries AS (
  SELECT race_id, captured_at, e.horse_no AS horse_no, e.win_odds AS win_odds
  FROM (SELECT race_id, captured_at, unnest(odds) AS e FROM caps)
  WHERE e.horse_no IS NOT NULL AND e.win_odds IS NOT NULL
),
drift AS (
  SELECT race_id, horse_no, arg_max(win_odds, captured_at) / arg_min(win_odds, captured_at) AS drift_ratio
  FROM entries GROUP BY race_id, horse_no
),
joined AS (
  SELECT d.drift_ratio, r.finish,
         CASE WHEN d.drift_ratio < 0.9 THEN 'shortened' WHEN d.drift_ratio <= 1.1 THEN 'steady'
              WHEN d.drift_ratio IS NOT NULL THEN 'drifted' END AS band
  FROM drift d JOIN clean_runs r ON d.race_id = r.race_id AND d.horse_no = r.horse_no
)
SELECT band, CAST(count(*) AS BIGINT) AS runners, CAST(count(CASE WHEN finish <= 3 THEN 1 END) AS BIGINT) AS top3,
       CAST(count(CASE WHEN finish <= 3 THEN 1 END) AS DOUBLE) / count(*) AS top_three_rate,
       avg(drift_ratio) AS mean_drift_ratio
FROM joined GROUP BY band
