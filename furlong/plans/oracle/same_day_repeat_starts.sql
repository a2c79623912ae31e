WITH {{clean_runs}}
SELECT horse, race_date, CAST(count(DISTINCT race_id) AS BIGINT) AS starts,
       min(race_id) AS first_race_id, max(race_id) AS last_race_id
FROM clean_runs GROUP BY horse, race_date HAVING count(DISTINCT race_id) >= 2
