WITH {{clean_runs}}
keyed AS (
  SELECT *, CAST(date_diff('day', DATE '1970-01-01', race_date) AS BIGINT) * 100000000000000 + race_id AS ok,
         CASE WHEN distance IS NULL THEN NULL WHEN distance <= 1300 THEN 'sprint' WHEN distance <= 1899 THEN 'mile'
              WHEN distance <= 2100 THEN 'intermediate' WHEN distance <= 2700 THEN 'long' ELSE 'extended' END AS distance_band
  FROM clean_runs
),
w AS (
  SELECT *,
    avg(finish) OVER (PARTITION BY horse ORDER BY ok RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS all_tracks_avg_rank,
    count(*) OVER (PARTITION BY horse, distance_band ORDER BY ok RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS bs,
    avg(finish) OVER (PARTITION BY horse, distance_band ORDER BY ok RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ba
  FROM keyed
)
SELECT race_id, horse, race_date, distance, distance_band,
       CASE WHEN distance_band IS NOT NULL THEN CAST(bs AS BIGINT) END AS band_starts,
       CASE WHEN distance_band IS NOT NULL THEN ba END AS band_avg_rank,
       all_tracks_avg_rank,
       CASE WHEN distance_band IS NOT NULL THEN COALESCE(ba - all_tracks_avg_rank, 0.0) END AS diff_rank_band_vs_overall
FROM w
