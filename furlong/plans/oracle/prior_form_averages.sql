WITH {{history}}
fill AS (SELECT avg(all_tracks_avg_rank) AS m FROM history)
SELECT race_id, horse, race_date, all_tracks_avg_rank, COALESCE(all_tracks_avg_rank, fill.m) AS all_tracks_avg_rank_filled
FROM history, fill
