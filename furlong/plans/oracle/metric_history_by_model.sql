WITH long AS (SELECT recorded_at, model_name, unnest(metrics) AS m FROM eval_records)
SELECT model_name, m.name AS metric, CAST(count(*) AS BIGINT) AS records,
       min(m.value) AS min_value, max(m.value) AS max_value,
       arg_max(m.value, {'t': recorded_at, 'v': m.value}) AS latest_value,
       min(recorded_at) AS first_recorded_at
FROM long GROUP BY model_name, m.name
