WITH {{clean_runs}}
done AS (SELECT 1)
SELECT race_id, horse, odds, CASE WHEN odds > -1 THEN ln(1 + odds) END AS sample_weight FROM clean_runs
