WITH {{history}}
SELECT race_id, horse, race_date, CAST(start_no AS BIGINT) AS start_no FROM history
