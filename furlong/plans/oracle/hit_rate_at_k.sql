WITH {{labelled}}
{{race_metrics}}
done AS (SELECT 1)
SELECT method, CAST(races AS BIGINT) AS races, hit_rate_at_3 FROM race_summary
