WITH {{clean_runs}}
done AS (SELECT 1)
SELECT race_id, horse, weight_carried, (weight_carried - 48.0) * 2.0 AS scaled_weight FROM clean_runs
