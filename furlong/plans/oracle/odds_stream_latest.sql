WITH entries AS (
  SELECT TRY_CAST(trim(race_id) AS BIGINT) AS race_id, captured_at, received_at, e.horse_no AS horse_no, e.win_odds AS win_odds
  FROM (SELECT race_id, captured_at, received_at, unnest(odds) AS e FROM odds_snapshots)
  WHERE e.horse_no IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY race_id, horse_no ORDER BY captured_at DESC, received_at DESC, win_odds DESC NULLS LAST) AS rn,
         count(DISTINCT captured_at) OVER (PARTITION BY race_id, horse_no) AS captures
  FROM entries
)
SELECT race_id, horse_no, captured_at, win_odds, CAST(captures AS BIGINT) AS captures FROM ranked WHERE rn = 1
