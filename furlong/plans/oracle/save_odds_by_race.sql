WITH entries AS (
  SELECT TRY_CAST(trim(race_id) AS BIGINT) AS race_id, captured_at, received_at, unnest(odds) AS e FROM odds_snapshots
),
ranked AS (
  SELECT race_id, captured_at, e.horse_no AS horse_no, e.win_odds AS win_odds,
         row_number() OVER (PARTITION BY race_id, captured_at, e.horse_no ORDER BY received_at DESC, e.win_odds DESC NULLS LAST) AS rn
  FROM entries WHERE e.horse_no IS NOT NULL
)
SELECT race_id, captured_at, horse_no, win_odds FROM ranked WHERE rn = 1
