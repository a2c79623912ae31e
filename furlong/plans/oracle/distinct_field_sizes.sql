WITH {{clean_runs}}
SELECT race_id, CAST(count(*) AS BIGINT) AS field_size FROM clean_runs GROUP BY race_id ORDER BY race_id LIMIT 10
