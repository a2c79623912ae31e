WITH {{page_rows}}
ordered AS (
  SELECT *,
    lag(race_date) OVER w AS prev_date, lag(1) OVER w AS earlier
  FROM latest_rows
  WINDOW w AS (PARTITION BY horse_id ORDER BY race_date ASC NULLS FIRST, race_id, position)
)
SELECT race_id, race_date, finish, bracket, horse_no, horse_id, odds,
       CASE WHEN horse_id IS NOT NULL THEN prev_date END AS last_race_date,
       CAST(date_diff('day', CASE WHEN horse_id IS NOT NULL THEN prev_date END, race_date) AS INTEGER) AS days_since_last_race,
       CASE WHEN horse_id IS NOT NULL AND earlier IS NOT NULL THEN 0 ELSE 1 END AS is_debut
FROM ordered
