WITH {{clean_runs}}
done AS (SELECT 1)
SELECT race_id, horse, odds, CASE WHEN odds > 0 THEN ln(odds) END AS log_odds FROM clean_runs
