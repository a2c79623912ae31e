WITH {{history}}
picked AS (
  SELECT horse, race_date, max({'r': race_id, 'a': bad_tracks_avg_rank}).a AS looked_up_bad_avg_rank
  FROM history WHERE is_bad_track = 1 GROUP BY horse, race_date
)
SELECT h.race_id, h.horse, h.race_date, p.looked_up_bad_avg_rank
FROM history h LEFT JOIN picked p ON h.horse = p.horse AND h.race_date = p.race_date
