WITH {{history}}
fill AS (SELECT avg(all_tracks_avg_rank) AS m FROM history)
SELECT race_id, horse, race_date, is_bad_track, CAST(bad_tracks_count AS BIGINT) AS bad_tracks_count, has_bad_track_exp,
       bad_tracks_avg_rank, all_tracks_avg_rank,
       COALESCE(bad_tracks_avg_rank - all_tracks_avg_rank, 0.0) AS diff_rank_bad_vs_overall,
       COALESCE(bad_tracks_avg_rank, all_tracks_avg_rank, fill.m) AS bad_tracks_avg_rank_filled
FROM history, fill
