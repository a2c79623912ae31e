WITH long AS (
  SELECT recorded_at, model_name, metrics, feature_importance,
         unnest(feature_importance) AS fi, generate_subscripts(feature_importance, 1) AS pos
  FROM eval_records
)
SELECT recorded_at, model_name, fi.feature AS feature, fi.importance AS importance,
       CAST(row_number() OVER (PARTITION BY recorded_at, model_name, metrics, feature_importance
                               ORDER BY fi.importance DESC, fi.feature ASC, pos ASC) AS INTEGER) AS rank,
       CASE WHEN sum(fi.importance) OVER (PARTITION BY recorded_at, model_name, metrics, feature_importance) <> 0
            THEN fi.importance / sum(fi.importance) OVER (PARTITION BY recorded_at, model_name, metrics, feature_importance) * 100.0 END AS share
FROM long
