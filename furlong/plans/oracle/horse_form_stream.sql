WITH {{clean_runs}}
done AS (SELECT 1)
SELECT horse, CAST(count(*) AS BIGINT) AS starts,
       max({'d': race_date, 'r': race_id, 'nf': -finish}).d AS last_race_date,
       max({'d': race_date, 'r': race_id, 'nf': -finish}).r AS last_race_id,
       CAST(-max({'d': race_date, 'r': race_id, 'nf': -finish}).nf AS INTEGER) AS last_finish,
       min(final_3f) AS best_final_3f, avg(finish) AS mean_finish,
       CAST(count(CASE WHEN going IN ('重', '不良') THEN 1 END) AS BIGINT) AS bad_going_starts
FROM clean_runs GROUP BY horse
