WITH {{clean_runs}}
SELECT r.race_id, r.horse, r.race_date, r.jockey,
       (SELECT count(*) FROM clean_runs e WHERE e.horse = r.horse AND e.jockey IS NOT DISTINCT FROM r.jockey
          AND (e.race_date < r.race_date OR e.race_date = r.race_date AND e.race_id < r.race_id)) AS pair_rides,
       (SELECT avg(CASE WHEN e.finish <= 3 THEN 1.0 ELSE 0.0 END) FROM clean_runs e WHERE e.horse = r.horse
          AND e.jockey IS NOT DISTINCT FROM r.jockey
          AND (e.race_date < r.race_date OR e.race_date = r.race_date AND e.race_id < r.race_id)) AS pair_top_three_rate
FROM clean_runs r
