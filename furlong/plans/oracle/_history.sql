{{clean_runs}}
keyed AS (
  SELECT *, CAST(date_diff('day', DATE '1970-01-01', race_date) AS BIGINT) * 100000000000000 + race_id AS ok,
         CASE WHEN going IN ('重', '不良') THEN 1 ELSE 0 END AS is_bad_track
  FROM clean_runs
),
hist AS (
  SELECT *,
    max({'ok': ok, 'nf': -finish, 'f3k': final_3f IS NOT NULL, 'f3': final_3f, 'rck': race_class IS NOT NULL,
         'rc': race_class, 'd': race_date}) OVER prior AS prev,
    avg(finish) OVER prior AS all_tracks_avg_rank,
    COALESCE(sum(is_bad_track) OVER prior, 0) AS bad_tracks_count,
    avg(CASE WHEN is_bad_track = 1 THEN finish END) OVER prior AS bad_prior_avg,
    min(final_3f) OVER prior AS best_final_3f,
    count(*) OVER prior + 1 AS start_no
  FROM keyed
  WINDOW prior AS (PARTITION BY horse ORDER BY ok RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
history AS (
  SELECT *,
    CAST(-prev.nf AS INTEGER) AS last_finish_order,
    CASE WHEN prev IS NOT NULL THEN 1 ELSE 0 END AS has_prev_race_data,
    prev.f3 AS last_final_3f,
    CASE WHEN prev.f3 IS NOT NULL THEN 1 ELSE 0 END AS has_last_final_3f,
    prev.d AS last_race_date,
    CAST(date_diff('day', prev.d, race_date) AS INTEGER) AS days_since_last_race,
    CASE WHEN prev IS NULL THEN 'デビュー'
         WHEN date_diff('day', prev.d, race_date) < 8 THEN '連闘'
         WHEN date_diff('day', prev.d, race_date) < 15 THEN '中1週'
         WHEN date_diff('day', prev.d, race_date) < 35 THEN '中2-4週'
         WHEN date_diff('day', prev.d, race_date) < 91 THEN '1-3ヶ月'
         WHEN date_diff('day', prev.d, race_date) < 182 THEN '3-6ヶ月'
         WHEN date_diff('day', prev.d, race_date) < 365 THEN '6ヶ月-1年'
         ELSE '1年以上' END AS interval_category,
    CASE WHEN prev IS NULL THEN 1 ELSE 0 END AS is_debut,
    prev.rc AS last_class,
    CASE WHEN bad_tracks_count >= 2 THEN 1 ELSE 0 END AS has_bad_track_exp,
    CASE WHEN is_bad_track = 1 THEN bad_prior_avg END AS bad_tracks_avg_rank
  FROM hist
),
